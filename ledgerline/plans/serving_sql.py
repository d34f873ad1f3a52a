"""DuckDB statements of the dashboard queries and the BI export."""

from __future__ import annotations

from ledgerline.plans.exceptions_sql import LOG_CTES
from ledgerline.plans.quality_sql import QUALITY_REPORT_SQL
from ledgerline.plans.serving import REFRESH_NOTE
from ledgerline.plans.sql_text import with_ctes

SERVING_CTES = LOG_CTES + [
    ("published", "SELECT *, reporting_status <> 'Ready' AS exception_flag FROM flagged"),
    (
        "snapshot",
        "SELECT * FROM monthly_summary WHERE reporting_month = (SELECT MAX(reporting_month) FROM monthly_summary)",
    ),
    (
        "categories",
        "SELECT customer_id, CASE WHEN risk_rating IN ('Low', 'Medium', 'High') THEN risk_rating || ' Risk' END "
        "AS risk_category, CASE WHEN overdue_ratio > -0.01 AND overdue_ratio <= 0 THEN 'No Overdue' "
        "WHEN overdue_ratio > 0 AND overdue_ratio <= 0.1 THEN 'Low Overdue' "
        "WHEN overdue_ratio > 0.1 AND overdue_ratio <= 0.3 THEN 'Watchlist' "
        "WHEN overdue_ratio > 0.3 AND overdue_ratio <= 1 THEN 'High Overdue' END AS overdue_category, "
        "CASE WHEN outstanding_amount > 0 THEN 'Outstanding' ELSE 'Collected' END AS collection_status "
        "FROM published",
    ),
    (
        "drilldown",
        "SELECT * FROM published WHERE country IS NOT NULL AND industry IS NOT NULL AND risk_rating IS NOT NULL",
    ),
]

_CUSTOMER_COLUMNS = (
    "customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
    "total_invoice_amount, collected_amount, outstanding_amount, overdue_amount, overdue_ratio, "
    "avg_days_to_payment, contract_value, active_contracts, open_cases, reporting_status, exception_flag"
)


def _serve(body: str) -> str:
    return with_ctes(SERVING_CTES, body)


PERIOD_SNAPSHOT_SQL = _serve("SELECT * FROM snapshot")
CUSTOMER_CATEGORIES_SQL = _serve("SELECT * FROM categories")
BI_EXPORT_SQL = _serve(
    "SELECT s.reporting_month, p.customer_id, p.customer_name, p.country, p.industry, p.company_size, "
    "p.risk_rating, p.account_manager, p.total_invoice_amount, p.collected_amount, p.outstanding_amount, "
    "p.overdue_amount, p.overdue_ratio, p.avg_days_to_payment, p.contract_value, p.active_contracts, "
    "p.open_cases, p.reporting_status, p.exception_flag, c.risk_category, c.overdue_category, "
    "c.collection_status, s.total_revenue, s.collection_rate, s.overdue_rate, s.target_revenue, "
    "s.target_achievement_rate, s.mom_revenue_change, "
    "'" + REFRESH_NOTE.replace("'", "''") + "' AS dashboard_refresh_note "
    "FROM published p JOIN categories c ON p.customer_id IS NOT DISTINCT FROM c.customer_id "
    "LEFT JOIN snapshot s ON TRUE"
)
FILTER_DOMAINS_SQL = _serve(
    "SELECT DISTINCT dimension, value FROM ("
    "SELECT 'month' AS dimension, reporting_month AS value FROM monthly_summary "
    "UNION ALL SELECT 'country', country FROM published "
    "UNION ALL SELECT 'industry', industry FROM published "
    "UNION ALL SELECT 'risk_rating', risk_rating FROM published) WHERE value IS NOT NULL"
)
CUSTOMER_DRILLDOWN_SQL = _serve(f"SELECT {_CUSTOMER_COLUMNS} FROM drilldown")
TOP_OUTSTANDING_CUSTOMERS_SQL = _serve(
    "SELECT customer_id, customer_name, outstanding_amount, "
    "CAST(row_number() OVER (ORDER BY outstanding_amount DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank "
    "FROM drilldown ORDER BY outstanding_amount DESC, customer_id ASC NULLS LAST LIMIT 15"
)
EXECUTIVE_OVERVIEW_SQL = _serve(
    "SELECT reporting_month, total_revenue, collection_rate, outstanding_amount, overdue_amount, active_customers, "
    "(SELECT COALESCE(SUM(overdue_amount) FILTER (WHERE risk_rating = 'High'), 0)::DECIMAL(18,2) FROM drilldown) "
    "AS high_risk_overdue FROM snapshot"
)
EXCEPTION_COUNTS_SQL = _serve(
    "SELECT 'severity' AS dimension, severity AS value, COUNT(*) AS exception_count FROM exception_log GROUP BY 2 "
    "UNION ALL SELECT * FROM (SELECT 'exception_type', exception_type, COUNT(*) AS n FROM exception_log "
    "GROUP BY 2 ORDER BY n DESC, exception_type ASC LIMIT 10)"
)
REPORT_SERIES_SQL = with_ctes(
    SERVING_CTES + [("quality", QUALITY_REPORT_SQL)],
    "SELECT 'monthly' AS series, reporting_month AS label, metric, value FROM ("
    + " UNION ALL ".join(
        f"SELECT reporting_month, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM monthly_summary"
        for m in [
            "total_revenue",
            "collected_amount",
            "collection_rate",
            "overdue_rate",
            "target_achievement_rate",
            "open_cases",
            "target_revenue",
        ]
    )
    + ") UNION ALL SELECT 'quality', check_name || '|' || table_name, 'failed_records', "
    "CAST(failed_records AS DOUBLE) FROM quality",
)
