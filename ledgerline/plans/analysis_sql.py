"""DuckDB statements of the receivables analyses."""

from __future__ import annotations

from ledgerline.plans.cleaning_sql import CLEANING_CTES
from ledgerline.plans.sql_text import dte, money, txt, with_ctes

_CUSTOMER = "LEFT JOIN clean_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id"

RECEIVABLES_CUBE_SQL = with_ctes(
    CLEANING_CTES,
    f"""SELECT reporting_month, country, industry, risk_rating, GROUPING(country) = 1 AS all_countries,
    GROUPING(industry) = 1 AS all_industries, GROUPING(risk_rating) = 1 AS all_risk_ratings,
    COUNT(DISTINCT s.customer_id) AS total_customers,
    COUNT(DISTINCT s.customer_id) FILTER (WHERE active_flag = 'Y') AS active_customers,
    SUM(invoice_amount)::DECIMAL(18,2) AS total_revenue, SUM(collected_amount)::DECIMAL(18,2) AS collected_amount,
    SUM(outstanding_amount)::DECIMAL(18,2) AS outstanding_amount,
    SUM(CASE WHEN is_overdue THEN outstanding_amount ELSE 0 END)::DECIMAL(18,2) AS overdue_amount,
    AVG(days_to_payment) AS avg_days_to_payment
FROM status s {_CUSTOMER}
GROUP BY reporting_month, CUBE (country, industry, risk_rating)""",
)

COUNTRY_TARGET_ATTAINMENT_SQL = with_ctes(
    [
        *CLEANING_CTES,
        (
            "reached",
            "SELECT reporting_month AS m, country AS c, SUM(invoice_amount) AS revenue, SUM(collected_amount) AS collected, "
            "COUNT(DISTINCT s.customer_id) AS n, COUNT(DISTINCT s.customer_id) FILTER (WHERE risk_rating = 'High') AS high "
            f"FROM status s {_CUSTOMER} GROUP BY ALL",
        ),
        (
            "aims",
            f"SELECT strftime({dte(txt('month'))}, '%Y-%m') AS m, {txt('country')} AS c, SUM({money('target_revenue')}) AS aim, "
            "AVG(target_collection_rate) FILTER (WHERE NOT isnan(target_collection_rate)) AS rate "
            "FROM monthly_targets GROUP BY ALL HAVING m IS NOT NULL",
        ),
    ],
    """SELECT COALESCE(r.m, a.m) AS reporting_month, CASE WHEN r.m IS NULL THEN a.c ELSE r.c END AS country,
    COALESCE(revenue, 0)::DECIMAL(18,2) AS total_revenue, aim::DECIMAL(18,2) AS target_revenue,
    COALESCE(revenue, 0)::DOUBLE / NULLIF(aim, 0)::DOUBLE AS revenue_attainment,
    COALESCE(collected, 0)::DECIMAL(18,2) AS collected_amount, collected::DOUBLE / NULLIF(revenue, 0)::DOUBLE AS collection_rate,
    rate AS target_collection_rate, COALESCE(n, 0) AS total_customers, COALESCE(high, 0) AS high_risk_customers,
    high::DOUBLE / NULLIF(n, 0) AS high_risk_customer_share
FROM reached r FULL JOIN aims a ON r.m = a.m AND r.c IS NOT DISTINCT FROM a.c""",
)

COLLECTION_EFFECTIVENESS_SQL = with_ctes(
    [
        *CLEANING_CTES,
        ("owned", f"SELECT s.*, country, strftime(invoice_date, '%Y-%m') AS m FROM clean_invoices s {_CUSTOMER}"),
        ("grid", "SELECT m, country FROM (SELECT DISTINCT m FROM owned), (SELECT DISTINCT country FROM owned)"),
        ("paid", "SELECT invoice_id, strftime(payment_date, '%Y-%m') AS m, SUM(payment_amount) AS paid FROM clean_payments GROUP BY ALL"),
        (
            "balances",
            "SELECT g.m, o.country, o.invoice_id, ANY_VALUE(o.invoice_amount) - COALESCE(SUM(p.paid), 0) AS due "
            "FROM (SELECT DISTINCT m FROM grid) g JOIN owned o ON o.m < g.m "
            "LEFT JOIN paid p ON p.invoice_id = o.invoice_id AND p.m < g.m GROUP BY ALL",
        ),
        ("opening", "SELECT m, country, SUM(GREATEST(due, 0)) AS amount FROM balances GROUP BY ALL"),
        ("invoiced", "SELECT m, country, SUM(invoice_amount) AS amount FROM owned GROUP BY ALL"),
        ("collected", "SELECT p.m, country, SUM(paid) AS amount FROM paid p JOIN owned o USING (invoice_id) GROUP BY ALL"),
        (
            "figures",
            "SELECT g.m AS reporting_month, g.country, COALESCE(a.amount, 0)::DECIMAL(18,2) AS opening_receivables, "
            "COALESCE(b.amount, 0)::DECIMAL(18,2) AS invoiced_amount, COALESCE(c.amount, 0)::DECIMAL(18,2) AS collected_amount "
            "FROM grid g LEFT JOIN opening a ON a.m = g.m AND a.country IS NOT DISTINCT FROM g.country "
            "LEFT JOIN invoiced b ON b.m = g.m AND b.country IS NOT DISTINCT FROM g.country "
            "LEFT JOIN collected c ON c.m = g.m AND c.country IS NOT DISTINCT FROM g.country",
        ),
    ],
    "SELECT *, collected_amount::DOUBLE / NULLIF(opening_receivables + invoiced_amount, 0)::DOUBLE AS effectiveness_index FROM figures",
)

INVOICE_VERSION_HISTORY_SQL = f"""WITH stored AS (SELECT *, row_number() OVER () AS place FROM invoices),
rows AS (SELECT *, (customer_id, invoice_date, due_date, invoice_amount, currency, status)::VARCHAR AS content
    FROM stored WHERE {txt('invoice_id')} IS NOT NULL),
compared AS (SELECT *, lag(content) OVER (PARTITION BY invoice_id ORDER BY extracted_at, place) AS earlier FROM rows)
SELECT invoice_id, row_number() OVER w AS version, customer_id, invoice_date, due_date, invoice_amount, currency, status,
    extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM compared WHERE content IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY invoice_id ORDER BY extracted_at, place)"""
