"""DuckDB statements of the transaction validation outputs."""

from __future__ import annotations

from ledgerline.plans.sql_text import dte, money, txt, with_ctes

TXN_CTES = [
    (
        "txn",
        "SELECT "
        + ", ".join(
            [
                f"{txt('transaction_id')} AS transaction_id",
                f"{txt('customer_id')} AS customer_id",
                f"{txt('business_unit')} AS business_unit",
                f"{txt('region')} AS region",
                f"{dte(txt('transaction_date'))} AS transaction_date",
                f"{money('amount')} AS amount",
                f"{txt('status_code')} AS status_code",
                f"{txt('segment')} AS segment",
                f"{txt('product_group')} AS product_group",
            ]
        )
        + " FROM transactions",
    ),
    (
        "labelled",
        "SELECT transaction_id, customer_id, business_unit, region, transaction_date, amount, status_code, segment, "
        "product_group, CASE WHEN reason IS NULL THEN 'OK' ELSE 'REJECTED' END AS validation_status, "
        "reason AS validation_reason FROM (SELECT *, CASE "
        "WHEN transaction_date IS NULL OR transaction_date < DATE '2023-01-01' OR transaction_date > DATE '2024-12-31' "
        "THEN 'date_out_of_range' "
        "WHEN COUNT(*) OVER (PARTITION BY transaction_id) > 1 THEN 'duplicate_transaction' "
        "WHEN amount < 0 THEN 'negative_amount' END AS reason FROM txn)",
    ),
    ("ok", "SELECT * FROM labelled WHERE validation_status = 'OK'"),
]


def _txn(body: str) -> str:
    return with_ctes(TXN_CTES, body)


TXN_QUARANTINE_SQL = _txn("SELECT * FROM labelled")
TXN_VALIDATION_COUNTS_SQL = _txn("SELECT validation_status AS status, COUNT(*) AS count FROM labelled GROUP BY 1")
TXN_MONTHLY_TOTALS_SQL = _txn(
    "SELECT strftime(transaction_date, '%Y-%m') AS month_key, business_unit, "
    "COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total_amount FROM ok WHERE business_unit IS NOT NULL GROUP BY 1, 2"
)
TXN_SEGMENT_TOTALS_SQL = _txn(
    "SELECT segment, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS segment_amount FROM ok "
    "WHERE segment IS NOT NULL GROUP BY 1"
)
TXN_DIMENSIONS_SQL = _txn("SELECT DISTINCT business_unit, region, segment FROM ok")
TXN_EXECUTIVE_SUMMARY_SQL = _txn(
    "SELECT COUNT(*) AS record_count, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total_amount, "
    "format('{:,.2f}', COALESCE(SUM(amount), 0)::DOUBLE) AS total_text FROM ok"
)
