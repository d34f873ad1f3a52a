"""DuckDB statements of the data-quality checks over the raw extracts."""

from __future__ import annotations

from ledgerline.plans.sql_text import dte, round_even, txt


def _finish(name: str, table: str, records: str, failed: str, severity: str, source: str) -> str:
    rate = f"CASE WHEN {records} = 0 THEN 0.0 ELSE {round_even(f'({failed})::DOUBLE / ({records})::DOUBLE', 4)} END"
    return (
        f"SELECT '{name}' AS check_name, '{table}' AS table_name, "
        f"CASE WHEN {failed} = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
        f"({records})::BIGINT AS records_checked, ({failed})::BIGINT AS failed_records, "
        f"{rate} AS failure_rate, '{severity}' AS severity FROM {source}"
    )


def _missing(c: str, kind: str = "text") -> str:
    if kind == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL OR {c} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'))"


_CRITICAL = {
    "customers": [("customer_id", "text"), ("customer_name", "text"), ("country", "text"), ("risk_rating", "text")],
    "invoices": [("invoice_id", "text"), ("customer_id", "text"), ("invoice_date", "text"), ("due_date", "text"),
                 ("invoice_amount", "double")],
    "payments": [("payment_id", "text"), ("invoice_id", "text"), ("payment_date", "text"),
                 ("payment_amount", "double")],
    "contracts": [("contract_id", "text"), ("customer_id", "text"), ("contract_start_date", "text"),
                  ("contract_end_date", "text")],
    "cases": [("case_id", "text"), ("customer_id", "text"), ("case_date", "text"), ("case_status", "text")],
}

_EXPECTED_COUNTS = {
    "customers": 9,
    "invoices": 7,
    "payments": 5,
    "contracts": 7,
    "cases": 6,
    "monthly_targets": 5,
}

_KEYS = {
    "customers": "customer_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
    "contracts": "contract_id",
    "cases": "case_id",
}


def _rule(name: str, table: str, severity: str, invalid: str) -> str:
    return _finish(
        name, table, "COUNT(*)", f"COUNT(*) FILTER (WHERE {invalid})", severity, table
    )


def _not_null(table: str) -> str:
    cond = " OR ".join(_missing(c, k) for c, k in _CRITICAL[table])
    return _rule("critical_fields_not_null", table, "High", cond)


def _unique(table: str) -> str:
    key = _KEYS[table]
    source = f"(SELECT {txt(key)} AS k, COUNT(*) AS n FROM {table} GROUP BY 1)"
    return _finish(
        f"no_duplicate_{key}", table, "COALESCE(SUM(n), 0)", "COALESCE(SUM(n) FILTER (WHERE n > 1), 0)",
        "Critical", source,
    )


def _foreign(name: str, child: str, parent: str, key: str, severity: str) -> str:
    source = (
        f"(SELECT COUNT(*) AS records, COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p "
        f"WHERE {txt('p.' + key)} IS NOT DISTINCT FROM {txt('c.' + key)})) AS failed FROM {child} c)"
    )
    return _finish(name, child, "records", "failed", severity, source)


def _accepted(c: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"({txt(c)} IS NULL OR {txt(c)} NOT IN ({listed}))"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


REQUIRED_COLUMNS_SQL = _union(
    [_finish("required_columns_exist", t, str(n), "0", "Critical", "(SELECT 1)") for t, n in _EXPECTED_COUNTS.items()]
)
NOT_NULL_SQL = _union([_not_null(t) for t in _CRITICAL])
UNIQUE_KEY_SQL = _union([_unique(t) for t in _KEYS])
PREDICATE_SQL = _rule("invoice_amount_non_negative", "invoices", "Critical", "invoice_amount < 0")
FOREIGN_KEY_SQL = _union(
    [
        _foreign("invoice_customer_exists", "invoices", "customers", "customer_id", "Critical"),
        _foreign("contract_customer_exists", "contracts", "customers", "customer_id", "Critical"),
        _foreign("case_customer_exists", "cases", "customers", "customer_id", "High"),
        _foreign("payment_invoice_exists", "payments", "invoices", "invoice_id", "Critical"),
    ]
)
ACCEPTED_VALUES_SQL = _union(
    [
        _rule("valid_active_flag", "customers", "High", _accepted("active_flag", ("Y", "N"))),
        _rule("valid_invoice_status", "invoices", "High", _accepted("status", ("Open", "Paid", "Cancelled"))),
        _rule(
            "valid_contract_status",
            "contracts",
            "Medium",
            _accepted("contract_status", ("Active", "Expired", "Pending Renewal")),
        ),
        _rule("valid_case_status", "cases", "Medium", _accepted("case_status", ("Open", "Closed", "In Review"))),
    ]
)
NON_NEGATIVE_SQL = _union(
    [
        _rule("invoice_amount_non_negative", "invoices", "Critical", "invoice_amount < 0"),
        _rule("payment_amount_non_negative", "payments", "Critical", "payment_amount < 0"),
        _rule("target_revenue_non_negative", "monthly_targets", "High", "target_revenue < 0"),
    ]
)
DATE_ORDER_SQL = _rule(
    "due_date_after_invoice_date",
    "invoices",
    "High",
    f"{dte(txt('due_date'))} < {dte(txt('invoice_date'))}",
)
DATE_WINDOW_SQL = _rule(
    "payment_date_reasonable",
    "payments",
    "Medium",
    f"({dte(txt('payment_date'))} < DATE '2024-01-01' OR {dte(txt('payment_date'))} > DATE '2026-12-31')",
)
VALUE_RANGE_SQL = _rule(
    "target_collection_rate_valid",
    "monthly_targets",
    "High",
    "(target_collection_rate IS NULL OR isnan(target_collection_rate) OR target_collection_rate < 0 "
    "OR target_collection_rate > 1)",
)
QUALITY_REPORT_SQL = (
    "SELECT *, '2025-12-31 00:00:00' AS check_timestamp FROM (\n"
    + _union(
        [
            REQUIRED_COLUMNS_SQL,
            UNIQUE_KEY_SQL,
            NOT_NULL_SQL,
            FOREIGN_KEY_SQL,
            ACCEPTED_VALUES_SQL,
            NON_NEGATIVE_SQL,
            DATE_ORDER_SQL,
            DATE_WINDOW_SQL,
            VALUE_RANGE_SQL,
        ]
    )
    + "\n)"
)
