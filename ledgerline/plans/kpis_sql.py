"""DuckDB statements of the monthly and per-customer KPI tables."""

from __future__ import annotations

from ledgerline.plans.cleaning_sql import CLEANING_CTES
from ledgerline.plans.sql_text import dte, money, ratio, round_even, txt, with_ctes

KPI_CTES = CLEANING_CTES + [
    (
        "status_attrs",
        "SELECT s.*, c.active_flag, c.risk_rating FROM status s "
        "LEFT JOIN clean_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id",
    ),
    (
        "monthly_receivables",
        "SELECT reporting_month, COUNT(DISTINCT customer_id) AS total_customers, "
        "COUNT(DISTINCT CASE WHEN active_flag = 'Y' THEN customer_id END) AS active_customers, "
        "SUM(invoice_amount)::DECIMAL(18,2) AS total_revenue, "
        "SUM(collected_amount)::DECIMAL(18,2) AS collected_amount, "
        "SUM(outstanding_amount)::DECIMAL(18,2) AS outstanding_amount, "
        "COALESCE(SUM(CASE WHEN is_overdue THEN outstanding_amount ELSE 0 END), 0)::DECIMAL(18,2) AS overdue_amount, "
        "AVG(days_to_payment) AS avg_days_to_payment, "
        "COUNT(*) FILTER (WHERE risk_rating = 'High') AS high_risk_invoices "
        "FROM status_attrs GROUP BY reporting_month",
    ),
    (
        "monthly_cases",
        "SELECT strftime(case_date, '%Y-%m') AS reporting_month, "
        "COUNT(*) FILTER (WHERE case_status IN ('Open', 'In Review')) AS open_cases, "
        "COUNT(*) FILTER (WHERE case_status = 'Closed') AS closed_cases, "
        "COALESCE(SUM(case_amount), 0)::DECIMAL(18,2) AS case_amount "
        "FROM clean_cases GROUP BY 1",
    ),
    (
        "monthly_targets_t",
        f"SELECT strftime({dte(txt('month'))}, '%Y-%m') AS reporting_month, "
        f"{money('target_revenue')} AS target_revenue FROM monthly_targets",
    ),
    (
        "monthly_target_totals",
        "SELECT reporting_month, COALESCE(SUM(target_revenue), 0)::DECIMAL(18,2) AS target_revenue "
        "FROM monthly_targets_t WHERE reporting_month IS NOT NULL GROUP BY 1",
    ),
    (
        "with_previous",
        "SELECT *, LAG(total_revenue) OVER (ORDER BY reporting_month) AS prev_revenue FROM monthly_receivables",
    ),
    (
        "monthly_summary",
        "SELECT r.reporting_month, r.total_customers, r.active_customers, r.total_revenue, r.collected_amount, "
        "r.outstanding_amount, r.overdue_amount, "
        f"{ratio('r.collected_amount', 'r.total_revenue')} AS collection_rate, "
        f"{ratio('r.overdue_amount', 'r.total_revenue')} AS overdue_rate, "
        "COALESCE(c.open_cases, 0) AS open_cases, COALESCE(c.closed_cases, 0) AS closed_cases, "
        "COALESCE(c.case_amount, 0)::DECIMAL(18,2) AS case_amount, "
        f"COALESCE({round_even('r.avg_days_to_payment', 1)}, 0.0) AS avg_days_to_payment, "
        f"{ratio('r.high_risk_invoices', 'r.total_customers')} AS high_risk_customer_share, "
        "t.target_revenue, "
        f"{ratio('r.total_revenue', 't.target_revenue')} AS target_achievement_rate, "
        "CASE WHEN r.prev_revenue IS NULL THEN 0.0 ELSE "
        f"{round_even(ratio('r.total_revenue', 'r.prev_revenue') + ' - 1', 4)} END AS mom_revenue_change "
        "FROM with_previous r LEFT JOIN monthly_cases c ON r.reporting_month = c.reporting_month "
        "LEFT JOIN monthly_target_totals t ON r.reporting_month = t.reporting_month",
    ),
    (
        "customer_receivables",
        "SELECT customer_id, SUM(invoice_amount)::DECIMAL(18,2) AS total_invoice_amount, "
        "SUM(collected_amount)::DECIMAL(18,2) AS collected_amount, "
        "SUM(outstanding_amount)::DECIMAL(18,2) AS outstanding_amount, "
        "COALESCE(SUM(CASE WHEN is_overdue THEN outstanding_amount ELSE 0 END), 0)::DECIMAL(18,2) AS overdue_amount, "
        "AVG(days_to_payment) AS avg_days_to_payment FROM status WHERE customer_id IS NOT NULL GROUP BY 1",
    ),
    (
        "customer_contracts",
        "SELECT customer_id, COALESCE(SUM(annual_contract_value), 0)::DECIMAL(18,2) AS contract_value, "
        "COUNT(*) FILTER (WHERE contract_status = 'Active') AS active_contracts "
        "FROM clean_contracts WHERE customer_id IS NOT NULL GROUP BY 1",
    ),
    (
        "customer_open_cases",
        "SELECT customer_id, COUNT(*) FILTER (WHERE case_status IN ('Open', 'In Review')) AS open_cases "
        "FROM clean_cases WHERE customer_id IS NOT NULL GROUP BY 1",
    ),
    (
        "customer_base",
        "SELECT c.*, COALESCE(r.total_invoice_amount, 0) AS inv, COALESCE(r.collected_amount, 0) AS col, "
        "COALESCE(r.outstanding_amount, 0) AS outs, COALESCE(r.overdue_amount, 0) AS ovd, "
        "r.avg_days_to_payment AS avg_days, COALESCE(k.contract_value, 0) AS cval, "
        "COALESCE(k.active_contracts, 0) AS actc, COALESCE(o.open_cases, 0) AS openc, "
        "COALESCE(CASE WHEN COALESCE(r.total_invoice_amount, 0) = 0 THEN NULL ELSE "
        "COALESCE(r.overdue_amount, 0)::DOUBLE / r.total_invoice_amount::DOUBLE END, 0.0) AS raw_ratio "
        "FROM clean_customers c LEFT JOIN customer_receivables r ON c.customer_id = r.customer_id "
        "LEFT JOIN customer_contracts k ON c.customer_id = k.customer_id "
        "LEFT JOIN customer_open_cases o ON c.customer_id = o.customer_id",
    ),
    (
        "customer_report",
        "SELECT customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
        "inv::DECIMAL(18,2) AS total_invoice_amount, col::DECIMAL(18,2) AS collected_amount, "
        "outs::DECIMAL(18,2) AS outstanding_amount, ovd::DECIMAL(18,2) AS overdue_amount, "
        f"{round_even('raw_ratio', 4)} AS overdue_ratio, "
        f"COALESCE({round_even('avg_days', 1)}, 0.0) AS avg_days_to_payment, "
        "cval::DECIMAL(18,2) AS contract_value, actc AS active_contracts, openc AS open_cases, "
        "CASE WHEN active_flag = 'N' AND outs > 0 THEN 'Review inactive account' "
        "WHEN raw_ratio > 0.30 THEN 'Review overdue exposure' ELSE 'Ready' END AS reporting_status, "
        "active_flag, _ord FROM customer_base",
    ),
]


def _kpi(body: str) -> str:
    return with_ctes(KPI_CTES, body)


MONTHLY_RECEIVABLES_SQL = _kpi("SELECT * FROM monthly_receivables")
MONTHLY_CASES_SQL = _kpi("SELECT * FROM monthly_cases")
MONTHLY_TARGET_TOTALS_SQL = _kpi("SELECT * FROM monthly_target_totals")
PERIOD_CHANGE_SQL = _kpi(
    "SELECT reporting_month, total_revenue, mom_revenue_change FROM monthly_summary"
)
MONTHLY_SUMMARY_SQL = _kpi("SELECT * FROM monthly_summary")
CUSTOMER_RECEIVABLES_SQL = _kpi("SELECT * FROM customer_receivables")
CUSTOMER_CONTRACTS_SQL = _kpi("SELECT * FROM customer_contracts")
CUSTOMER_OPEN_CASES_SQL = _kpi("SELECT * FROM customer_open_cases")
CUSTOMER_REPORT_SQL = _kpi(
    "SELECT customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
    "total_invoice_amount, collected_amount, outstanding_amount, overdue_amount, overdue_ratio, "
    "avg_days_to_payment, contract_value, active_contracts, open_cases, reporting_status, "
    "reporting_status <> 'Ready' AS exception_flag FROM customer_report"
)

RECEIVABLES_AGEING_SQL = _kpi(
    "SELECT customer_id, SUM(outstanding_amount)::DECIMAL(18,2) AS outstanding_amount, "
    "COALESCE(SUM(outstanding_amount) FILTER (WHERE d <= 0), 0)::DECIMAL(18,2) AS not_due, "
    "COALESCE(SUM(outstanding_amount) FILTER (WHERE d BETWEEN 1 AND 30), 0)::DECIMAL(18,2) AS days_1_30, "
    "COALESCE(SUM(outstanding_amount) FILTER (WHERE d BETWEEN 31 AND 60), 0)::DECIMAL(18,2) AS days_31_60, "
    "COALESCE(SUM(outstanding_amount) FILTER (WHERE d BETWEEN 61 AND 90), 0)::DECIMAL(18,2) AS days_61_90, "
    "COALESCE(SUM(outstanding_amount) FILTER (WHERE d >= 91), 0)::DECIMAL(18,2) AS days_over_90, "
    "COUNT(*) AS open_invoices FROM (SELECT *, datediff('day', due_date, DATE '2025-12-31') AS d FROM status "
    "WHERE customer_id IS NOT NULL AND outstanding_amount > 0) GROUP BY customer_id"
)
