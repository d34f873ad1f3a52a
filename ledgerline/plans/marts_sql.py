"""DuckDB statements of the SQL-style reporting marts."""

from __future__ import annotations

from ledgerline.plans.marts import MART_EXCEPTION_TEXT
from ledgerline.plans.sql_text import dte, money, txt, with_ctes


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MART_CTES = [
    (
        "inv",
        f"SELECT {txt('invoice_id')} AS invoice_id, {txt('customer_id')} AS customer_id, "
        f"{dte(txt('invoice_date'))} AS invoice_date, {dte(txt('due_date'))} AS due_date, "
        f"{money('invoice_amount')} AS invoice_amount FROM invoices",
    ),
    (
        "pay",
        f"SELECT {txt('invoice_id')} AS invoice_id, {dte(txt('payment_date'))} AS payment_date, "
        f"{money('payment_amount')} AS payment_amount FROM payments",
    ),
    (
        "cust",
        "SELECT "
        + ", ".join(
            f"{txt(c)} AS {c}"
            for c in ["customer_id", "customer_name", "country", "industry", "company_size", "risk_rating",
                      "account_manager"]
        )
        + " FROM customers",
    ),
    (
        "tgt",
        f"SELECT {dte(txt('month'))} AS month, {money('target_revenue')} AS target_revenue FROM monthly_targets",
    ),
    (
        "cas",
        f"SELECT {dte(txt('case_date'))} AS case_date, {txt('case_status')} AS case_status, "
        f"{money('case_amount')} AS case_amount FROM cases",
    ),
    (
        "paid",
        "SELECT invoice_id, SUM(payment_amount) AS collected, MAX(payment_date) AS latest_payment_date "
        "FROM pay WHERE payment_amount >= 0 GROUP BY invoice_id",
    ),
    (
        "billed",
        "SELECT inv.*, date_trunc('month', invoice_date)::DATE AS reporting_month, "
        "COALESCE(paid.collected, 0)::DECIMAL(18,2) AS collected_amount, latest_payment_date "
        "FROM inv LEFT JOIN paid USING (invoice_id) WHERE invoice_amount >= 0 AND due_date >= invoice_date",
    ),
    (
        "balances",
        "SELECT *, (CASE WHEN collected_amount >= invoice_amount THEN 0 ELSE invoice_amount - collected_amount END)"
        "::DECIMAL(18,2) AS outstanding_amount FROM billed",
    ),
    (
        "base",
        "SELECT customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
        "invoice_id, reporting_month, invoice_amount, collected_amount, outstanding_amount, "
        "(CASE WHEN due_date < DATE '2025-12-31' THEN outstanding_amount ELSE 0 END)::DECIMAL(18,2) AS overdue_amount, "
        "latest_payment_date, due_date FROM balances JOIN cust USING (customer_id)",
    ),
    (
        "targets_by_month",
        "SELECT date_trunc('month', month)::DATE AS m, SUM(target_revenue)::DECIMAL(18,2) AS target_revenue "
        "FROM tgt WHERE month IS NOT NULL GROUP BY 1",
    ),
    (
        "kpis",
        "SELECT b.reporting_month, COUNT(DISTINCT b.customer_id) AS total_customers, "
        "SUM(b.invoice_amount)::DECIMAL(18,2) AS total_revenue, "
        "SUM(b.collected_amount)::DECIMAL(18,2) AS collected_amount, "
        "SUM(b.outstanding_amount)::DECIMAL(18,2) AS outstanding_amount, "
        "SUM(b.overdue_amount)::DECIMAL(18,2) AS overdue_amount, "
        "COUNT(DISTINCT CASE WHEN b.risk_rating = 'High' THEN b.customer_id END) AS high_customers "
        "FROM base b GROUP BY 1",
    ),
    (
        "followed",
        "SELECT *, LAG(total_revenue) OVER (ORDER BY reporting_month) AS before FROM kpis",
    ),
    (
        "monthly_kpis",
        "SELECT k.reporting_month, k.total_customers, k.total_revenue, k.collected_amount, k.outstanding_amount, "
        "k.overdue_amount, "
        "CAST(ROUND(k.collected_amount / NULLIF(k.total_revenue, 0), 4) AS DOUBLE) AS collection_rate, "
        "CAST(ROUND(k.overdue_amount / NULLIF(k.total_revenue, 0), 4) AS DOUBLE) AS overdue_rate, "
        "CAST(ROUND(k.high_customers::DECIMAL(20,0) / NULLIF(k.total_customers, 0)::DECIMAL(20,0), 4) AS DOUBLE) "
        "AS high_risk_customer_share, t.target_revenue, "
        "CAST(ROUND(k.total_revenue / NULLIF(t.target_revenue, 0), 4) AS DOUBLE) AS target_achievement_rate, "
        "CASE WHEN k.before <> 0 THEN CAST(ROUND((k.total_revenue - k.before) / k.before, 4) AS DOUBLE) END "
        "AS month_over_month_revenue_change "
        "FROM followed k LEFT JOIN targets_by_month t ON k.reporting_month = t.m",
    ),
    (
        "groups",
        "SELECT customer_id, customer_name, country, industry, risk_rating, "
        "SUM(outstanding_amount)::DECIMAL(18,2) AS outstanding_amount, "
        "SUM(overdue_amount)::DECIMAL(18,2) AS overdue_amount FROM base GROUP BY 1, 2, 3, 4, 5",
    ),
    (
        "ranked",
        "SELECT *, CAST(RANK() OVER (ORDER BY outstanding_amount DESC) AS INTEGER) AS outstanding_rank FROM groups",
    ),
]


def _mart(body: str) -> str:
    return with_ctes(MART_CTES, body)


MART_INVOICE_CONTROLS_SQL = _mart(
    "SELECT 'invoices' AS table_name, COUNT(*) AS records_checked, "
    "COUNT(*) FILTER (WHERE invoice_id IS NULL OR customer_id IS NULL) AS missing_key_records, "
    "COUNT(*) FILTER (WHERE invoice_amount < 0) AS negative_amount_records, "
    "COUNT(*) FILTER (WHERE due_date < invoice_date) AS invalid_due_date_records, "
    "(SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM inv GROUP BY invoice_id HAVING COUNT(*) > 1))"
    "::BIGINT AS duplicate_invoice_records, "
    "COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = i.customer_id)) "
    "AS orphan_invoice_records FROM inv i"
)
MART_REPORTING_BASE_SQL = _mart("SELECT * FROM base")
MART_MONTHLY_KPIS_SQL = _mart("SELECT * FROM monthly_kpis")


def _texts(kind: str) -> str:
    desc, action = MART_EXCEPTION_TEXT[kind]
    return f"'{kind}' AS exception_type, {_q(desc)} AS description, {_q(action)} AS suggested_action"


MART_EXCEPTIONS_SQL = _mart(
    "SELECT row_number() OVER (ORDER BY severity DESC, customer_id ASC NULLS LAST, reporting_month ASC NULLS LAST, "
    "exception_type ASC NULLS LAST, invoice_id ASC NULLS LAST) AS exception_id, reporting_month, customer_id, "
    "exception_type, severity, description, suggested_action FROM ("
    f"SELECT reporting_month, customer_id, {_texts('Invoice without payment')}, 'Medium' AS severity, invoice_id "
    "FROM base WHERE collected_amount = 0 "
    f"UNION ALL SELECT reporting_month, customer_id, {_texts('Overdue invoice')}, 'High', invoice_id "
    "FROM base WHERE overdue_amount > 0 "
    f"UNION ALL SELECT DATE '2025-12-01', customer_id, {_texts('High overdue ratio')}, 'High', NULL "
    "FROM base GROUP BY customer_id HAVING SUM(overdue_amount) / NULLIF(SUM(invoice_amount), 0) > 0.30)"
)
MART_DASHBOARD_EXPORT_SQL = _mart(
    "SELECT l.reporting_month, g.customer_id, g.customer_name, g.country, g.industry, g.company_size, "
    "g.risk_rating, g.account_manager, g.inv AS total_invoice_amount, g.col AS collected_amount, "
    "g.outs AS outstanding_amount, g.ovd AS overdue_amount, "
    "g.ovd::DOUBLE / NULLIF(g.inv, 0)::DOUBLE AS overdue_ratio, "
    "CASE WHEN g.ovd::DOUBLE / NULLIF(g.inv, 0)::DOUBLE > 0.30 THEN 'High Overdue' "
    "WHEN g.outs > 0 THEN 'Outstanding' ELSE 'Ready' END AS reporting_status, "
    "CASE WHEN g.risk_rating = 'High' THEN 'High Risk' WHEN g.risk_rating = 'Medium' THEN 'Medium Risk' "
    "ELSE 'Low Risk' END AS risk_category, l.total_revenue, l.collection_rate, l.overdue_rate, l.target_revenue, "
    "l.target_achievement_rate FROM (SELECT customer_id, customer_name, country, industry, company_size, "
    "risk_rating, account_manager, SUM(invoice_amount)::DECIMAL(18,2) AS inv, "
    "SUM(collected_amount)::DECIMAL(18,2) AS col, SUM(outstanding_amount)::DECIMAL(18,2) AS outs, "
    "SUM(overdue_amount)::DECIMAL(18,2) AS ovd FROM base GROUP BY 1, 2, 3, 4, 5, 6, 7) g "
    "LEFT JOIN (SELECT * FROM monthly_kpis WHERE reporting_month = (SELECT MAX(reporting_month) FROM monthly_kpis)) l "
    "ON TRUE"
)
MART_OUTSTANDING_RANK_SQL = _mart("SELECT * FROM ranked WHERE outstanding_rank <= 10")
MART_OPERATIONAL_SUMMARY_SQL = _mart(
    "SELECT k.reporting_month, k.total_revenue, k.collected_amount, k.outstanding_amount, k.overdue_amount, "
    "k.collection_rate, k.overdue_rate, c.open_cases, c.closed_cases, c.case_amount, "
    "(SELECT COALESCE(SUM(overdue_amount) FILTER (WHERE risk_rating = 'High'), 0)::DECIMAL(18,2) FROM groups) "
    "AS high_risk_overdue_exposure, "
    "(SELECT COUNT(*) FROM ranked WHERE outstanding_rank <= 10) AS top_10_outstanding_customers "
    "FROM monthly_kpis k LEFT JOIN (SELECT date_trunc('month', case_date)::DATE AS m, "
    "COUNT(*) FILTER (WHERE case_status IN ('Open', 'In Review')) AS open_cases, "
    "COUNT(*) FILTER (WHERE case_status = 'Closed') AS closed_cases, "
    "SUM(case_amount)::DECIMAL(18,2) AS case_amount FROM cas GROUP BY 1) c ON k.reporting_month = c.m"
)
