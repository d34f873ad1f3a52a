"""DuckDB statements of the follow-up jobs."""

from __future__ import annotations

from ledgerline.plans.cleaning_sql import CLEANING_CTES
from ledgerline.plans.sql_text import dte, money, txt, with_ctes

_STATUSES = "('Open', 'Paid', 'Cancelled')"


def _rows_on(table: str, key: str, day: str) -> str:
    """First copies among the rows of ``table`` that were extracted by each month end."""
    return (
        f"SELECT * FROM {table}, days WHERE (extracted_at AT TIME ZONE 'UTC')::DATE <= {day} "
        f"QUALIFY row_number() OVER (PARTITION BY {day}, {txt(key)} ORDER BY place) = 1"
    )


# A separate run for each month end.
MONTH_END_BACKFILL_SQL = f"""WITH days AS (
    SELECT (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)),
i AS (SELECT *, row_number() OVER () AS place FROM invoices), p AS (SELECT *, row_number() OVER () AS place FROM payments),
invoiced AS (
    SELECT as_of, {txt('invoice_id')} AS id, {money('invoice_amount')} AS amount, {dte(txt('due_date'))} AS due
    FROM ({_rows_on('i', 'invoice_id', 'as_of')})
    WHERE amount >= 0 AND due >= {dte(txt('invoice_date'))} AND status IN {_STATUSES}
        AND ({txt('customer_id')} IN (SELECT {txt('customer_id')} FROM customers WHERE {txt('customer_id')} IS NOT NULL)
            OR {txt('customer_id')} IS NULL AND EXISTS (SELECT 1 FROM customers WHERE {txt('customer_id')} IS NULL))),
paid AS (
    SELECT as_of, {txt('invoice_id')} AS id, SUM({money('payment_amount')}) AS amount
    FROM ({_rows_on('p', 'payment_id', 'as_of')})
    WHERE {money('payment_amount')} >= 0 AND {dte(txt('payment_date'))} IS NOT NULL GROUP BY ALL),
status AS (
    SELECT i.*, COALESCE(p.amount, 0) AS collected, GREATEST(i.amount - collected, 0) AS outstanding, outstanding > 0 AND due < i.as_of AS overdue
    FROM invoiced i LEFT JOIN paid p ON i.as_of = p.as_of AND i.id = p.id)
SELECT d.as_of, COUNT(s.as_of) AS invoices, COUNT(*) FILTER (WHERE outstanding > 0) AS open_invoices, COUNT(*) FILTER (WHERE overdue) AS overdue_invoices,
    COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS invoiced_amount, COALESCE(SUM(collected), 0)::DECIMAL(18,2) AS collected_amount,
    COALESCE(SUM(outstanding), 0)::DECIMAL(18,2) AS outstanding_amount,
    COALESCE(SUM(outstanding) FILTER (WHERE overdue), 0)::DECIMAL(18,2) AS overdue_amount
FROM days d LEFT JOIN status s ON s.as_of = d.as_of GROUP BY d.as_of"""


def _rejected(table: str, key: str, parent: str | None, parents: str | None, checks: str) -> str:
    known = ""
    if parent:
        known = f"WHEN NOT EXISTS (SELECT 1 FROM {parents} k WHERE k.{parent} IS NOT DISTINCT FROM t.{parent}) THEN 'unknown_parent' "
    return (
        f"SELECT '{table}' AS table_name, {key} AS record_id, {parent or 'NULL::VARCHAR'} AS parent_id, "
        f"CASE WHEN row_number() OVER (PARTITION BY {key} ORDER BY _ord) > 1 THEN 'duplicate_id' {known}{checks} END AS reason FROM {table}_t t"
    )


REJECTED_RECORDS_SQL = with_ctes(
    CLEANING_CTES,
    "SELECT * FROM ("
    + " UNION ALL ".join([
        _rejected("customers", "customer_id", None, None, ""),
        _rejected(
            "invoices", "invoice_id", "customer_id", "clean_customers",
            "WHEN invoice_amount IS NULL OR invoice_amount < 0 THEN 'invalid_amount' "
            "WHEN invoice_date IS NULL OR due_date IS NULL THEN 'invalid_date' WHEN due_date < invoice_date THEN 'due_before_invoice' "
            f"WHEN status IS NULL OR status NOT IN {_STATUSES} THEN 'invalid_status'",
        ),
        _rejected(
            "payments", "payment_id", "invoice_id", "clean_invoices",
            "WHEN payment_amount IS NULL OR payment_amount < 0 THEN 'invalid_amount' WHEN payment_date IS NULL THEN 'invalid_date'",
        ),
        _rejected("contracts", "contract_id", "customer_id", "clean_customers", ""),
        _rejected("cases", "case_id", "customer_id", "clean_customers", "WHEN case_date IS NULL THEN 'invalid_date'"),
    ])
    + ") WHERE reason IS NOT NULL",
)

def _ends(side: str, amount: str) -> str:
    return (
        f"SELECT customer_id, invoice_id, {amount} AS amount, SUM(amount) OVER (PARTITION BY customer_id "
        f"ORDER BY invoice_date, invoice_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS until FROM status WHERE customer_id IS NOT NULL AND {side}"
    )


SETTLE_OVERPAYMENTS_SQL = with_ctes(
    [
        *CLEANING_CTES,
        ("givers", _ends("collected_amount > invoice_amount", "collected_amount - invoice_amount")),
        ("takers", _ends("outstanding_amount > 0", "outstanding_amount")),
    ],
    """SELECT g.invoice_id AS surplus_invoice_id, t.invoice_id AS settled_invoice_id, g.customer_id,
    (LEAST(g.until, t.until) - GREATEST(g.until - g.amount, t.until - t.amount))::DECIMAL(18,2) AS settled_amount,
    (t.until - LEAST(g.until, t.until))::DECIMAL(18,2) AS remaining_amount
FROM givers g JOIN takers t ON g.customer_id = t.customer_id AND g.until > t.until - t.amount AND t.until > g.until - g.amount""",
)

_DURATION_CTES = [
    *CLEANING_CTES,
    (
        "early",
        "SELECT invoice_id, SUM(payment_amount) AS paid, MAX(payment_date) AS last FROM clean_payments "
        "WHERE payment_date <= DATE '2025-12-31' GROUP BY ALL",
    ),
    (
        "timed",
        "SELECT risk_rating, COALESCE(paid, 0) >= invoice_amount AS is_paid, GREATEST(invoice_amount - COALESCE(paid, 0), 0) AS due, "
        "CASE WHEN COALESCE(paid, 0) >= invoice_amount THEN GREATEST(last - invoice_date, 0) ELSE DATE '2025-12-31' - invoice_date END AS duration "
        "FROM clean_invoices i LEFT JOIN early e ON i.invoice_id = e.invoice_id "
        "LEFT JOIN clean_customers c ON i.customer_id IS NOT DISTINCT FROM c.customer_id "
        "WHERE invoice_date <= DATE '2025-12-31' AND invoice_amount > 0",
    ),
    ("paid_days", "SELECT risk_rating, duration AS day, COUNT(*) AS paid FROM timed WHERE is_paid GROUP BY ALL"),
    (
        "exposed",
        "SELECT p.*, (SELECT COUNT(*) FROM timed t WHERE t.risk_rating IS NOT DISTINCT FROM p.risk_rating AND t.duration >= p.day) AS at_risk FROM paid_days p",
    ),
    (
        "curves",
        "SELECT risk_rating, day::INTEGER AS day, at_risk, paid, "
        "list_product(LIST(1 - paid::DOUBLE / at_risk) OVER (PARTITION BY risk_rating ORDER BY day)) AS open_share FROM exposed",
    ),
]

PAYMENT_TIME_CURVES_SQL = with_ctes(_DURATION_CTES, "SELECT * FROM curves")


def _open_after(days: str) -> str:
    return f"COALESCE((SELECT MIN(open_share) FROM curves c WHERE c.risk_rating IS NOT DISTINCT FROM t.risk_rating AND c.day <= {days}), 1)"


CASH_FORECAST_SQL = with_ctes(
    [
        *_DURATION_CTES,
        (
            "chances",
            f"SELECT risk_rating, w AS week, due, {_open_after('duration')} AS now, {_open_after('duration + 7 * (w - 1)')} AS before, "
            f"{_open_after('duration + 7 * w')} AS after FROM (SELECT * FROM timed, range(1, 14) r(w) WHERE NOT is_paid) t",
        ),
    ],
    """SELECT risk_rating, week::INTEGER AS week, DATE '2025-12-31' + (7 * (week - 1) + 1)::INTEGER AS week_start, SUM(due)::DECIMAL(18,2) AS open_amount,
    SUM(CASE WHEN now = 0 THEN 0 ELSE due::DOUBLE * (before - after) / now END) AS expected_amount FROM chances GROUP BY ALL""",
)

#: Exact counts, which the estimates must be near.
PERIOD_CUSTOMERS_SQL = with_ctes(
    [*CLEANING_CTES, ("months", "SELECT strftime(d, '%Y-%m') AS m FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)")],
    """SELECT a.m AS first_month, b.m AS last_month, COUNT(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.m <= b.m LEFT JOIN status s ON s.reporting_month BETWEEN a.m AND b.m GROUP BY ALL""",
)

CUSTOMER_STATEMENTS_SQL = with_ctes(
    [
        *CLEANING_CTES,
        (
            "entries",
            "SELECT customer_id, invoice_date AS entry_date, 'invoice' AS entry_type, invoice_id AS entry_id, invoice_id, invoice_amount AS amount FROM clean_invoices "
            "UNION ALL SELECT i.customer_id, payment_date, 'payment', payment_id, p.invoice_id, -payment_amount "
            "FROM clean_payments p JOIN clean_invoices i ON p.invoice_id IS NOT DISTINCT FROM i.invoice_id",
        ),
    ],
    """SELECT e.customer_id, row_number() OVER w AS line_no, customer_name, entry_date, entry_type, entry_id, invoice_id,
    amount::DECIMAL(18,2) AS amount, (SUM(amount) OVER w)::DECIMAL(18,2) AS balance
FROM entries e LEFT JOIN clean_customers c ON e.customer_id IS NOT DISTINCT FROM c.customer_id
WINDOW w AS (PARTITION BY e.customer_id ORDER BY entry_date, entry_type, entry_id NULLS LAST ROWS UNBOUNDED PRECEDING)""",
)
