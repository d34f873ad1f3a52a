"""DuckDB statements of the row counts the publishing jobs return."""

from __future__ import annotations

from ledgerline.plans.close_sql import _parses
from ledgerline.plans.exceptions_sql import LOG_CTES
from ledgerline.plans.marts_sql import MART_CTES
from ledgerline.plans.quality_sql import QUALITY_REPORT_SQL
from ledgerline.plans.sql_text import dte, txt, with_ctes
from ledgerline.plans.transactions_sql import TXN_CTES

_DATES = {
    "customers": ["onboarding_date"],
    "invoices": ["invoice_date", "due_date"],
    "payments": ["payment_date"],
    "contracts": ["contract_start_date", "contract_end_date"],
    "cases": ["case_date"],
    "monthly_targets": [],
    "close_input": [],
    "transactions": ["transaction_date"],
}
_MONEY = {
    "customers": [],
    "invoices": ["invoice_amount"],
    "payments": ["payment_amount"],
    "contracts": ["annual_contract_value"],
    "cases": ["case_amount"],
    "monthly_targets": ["target_revenue"],
    "transactions": ["amount"],
}


def _load_row(table: str) -> str:
    bad_dates = " + ".join(
        [f"COUNT(*) FILTER (WHERE {txt(c)} IS NOT NULL AND {dte(txt(c))} IS NULL)" for c in _DATES[table]] or ["0"]
    )
    if table == "close_input":
        bad_amounts = " + ".join(
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND NOT {_parses(c)})"
            for c in ["actual_eur", "plan_eur"]
        )
    else:
        bad_amounts = " + ".join([f"COUNT(*) FILTER (WHERE isnan({c}))" for c in _MONEY[table]] or ["0"])
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, ({bad_dates})::BIGINT AS bad_date_values, "
        f"({bad_amounts})::BIGINT AS bad_amount_values FROM {table}"
    )


LOAD_RAW_EXTRACTS_SQL = "\nUNION ALL\n".join(_load_row(t) for t in _DATES)

PUBLISH_CLEAN_TABLES_SQL = with_ctes(
    LOG_CTES,
    "SELECT 'clean_customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_in, "
    "(SELECT COUNT(*) FROM clean_customers) AS rows_out "
    "UNION ALL SELECT 'clean_contracts', (SELECT COUNT(*) FROM contracts), (SELECT COUNT(*) FROM clean_contracts) "
    "UNION ALL SELECT 'clean_invoices', (SELECT COUNT(*) FROM invoices), (SELECT COUNT(*) FROM clean_invoices) "
    "UNION ALL SELECT 'clean_payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM clean_payments) "
    "UNION ALL SELECT 'clean_cases', (SELECT COUNT(*) FROM cases), (SELECT COUNT(*) FROM clean_cases) "
    "UNION ALL SELECT 'invoice_payment_status', (SELECT COUNT(*) FROM clean_invoices), (SELECT COUNT(*) FROM status)",
)

KPI_STAGE_REFRESH_SQL = with_ctes(
    LOG_CTES,
    "SELECT 'monthly_summary' AS output_name, (SELECT COUNT(*) FROM monthly_summary) AS row_count "
    "UNION ALL SELECT 'customer_report', (SELECT COUNT(*) FROM customer_report)",
)

EXCEPTION_STAGE_REFRESH_SQL = with_ctes(
    LOG_CTES,
    "SELECT 'exception_report' AS output_name, (SELECT COUNT(*) FROM exception_log) AS row_count "
    "UNION ALL SELECT 'customer_report', (SELECT COUNT(*) FROM customer_report)",
)

RECEIVABLES_REPORTING_PACK_SQL = with_ctes(
    LOG_CTES + [("quality", QUALITY_REPORT_SQL)],
    "SELECT 'quality_report' AS output_name, (SELECT COUNT(*) FROM quality) AS row_count "
    + "".join(
        f"UNION ALL SELECT '{name}', (SELECT COUNT(*) FROM {source}) "
        for name, source in [
            ("clean_customers", "clean_customers"),
            ("clean_contracts", "clean_contracts"),
            ("clean_invoices", "clean_invoices"),
            ("clean_payments", "clean_payments"),
            ("clean_cases", "clean_cases"),
            ("invoice_payment_status", "status"),
            ("monthly_summary", "monthly_summary"),
            ("exception_report", "exception_log"),
            ("customer_report", "customer_report"),
            ("bi_export", "customer_report"),
        ]
    ),
)

TRANSACTION_VALIDATION_RUN_SQL = with_ctes(
    TXN_CTES,
    "SELECT 'accepted' AS output_name, (SELECT COUNT(*) FROM ok) AS row_count "
    "UNION ALL SELECT 'rejected', (SELECT COUNT(*) FROM labelled WHERE validation_status = 'REJECTED') "
    "UNION ALL SELECT 'validation_report', (SELECT COUNT(DISTINCT validation_status) FROM labelled) "
    "UNION ALL SELECT 'monthly_summary', (SELECT COUNT(*) FROM (SELECT DISTINCT strftime(transaction_date, '%Y-%m'), "
    "business_unit FROM ok WHERE business_unit IS NOT NULL)) "
    "UNION ALL SELECT 'business_metadata', (SELECT COUNT(*) FROM (SELECT DISTINCT business_unit, region, segment FROM ok)) "
    "UNION ALL SELECT 'executive_summary', 1",
)

SQL_MARTS_REFRESH_SQL = with_ctes(
    MART_CTES,
    "SELECT 'reporting_base' AS output_name, (SELECT COUNT(*) FROM base) AS row_count "
    "UNION ALL SELECT 'monthly_kpis', (SELECT COUNT(*) FROM monthly_kpis) "
    "UNION ALL SELECT 'invoice_controls', 1 "
    "UNION ALL SELECT 'exceptions', (SELECT COUNT(*) FROM base WHERE collected_amount = 0) + "
    "(SELECT COUNT(*) FROM base WHERE overdue_amount > 0) + (SELECT COUNT(*) FROM (SELECT customer_id FROM base "
    "GROUP BY customer_id HAVING SUM(overdue_amount) / NULLIF(SUM(invoice_amount), 0) > 0.30)) "
    "UNION ALL SELECT 'dashboard_export', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name, country, "
    "industry, company_size, risk_rating, account_manager FROM base)) "
    "UNION ALL SELECT 'outstanding_rank', (SELECT COUNT(*) FROM ranked WHERE outstanding_rank <= 10) "
    "UNION ALL SELECT 'operational_summary', (SELECT COUNT(*) FROM monthly_kpis)",
)
