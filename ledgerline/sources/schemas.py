"""Declared columns of every raw extract and of the typed tables built from them.

Raw extracts hold text and doubles exactly as the source system delivered
them.  Typing turns missing-value texts into NULL, yyyy-MM-dd texts into dates
and money into exact decimals.
"""

from __future__ import annotations

# Raw columns per extract, in documented order: (name, Spark type).
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "string"),
        ("customer_name", "string"),
        ("country", "string"),
        ("industry", "string"),
        ("company_size", "string"),
        ("risk_rating", "string"),
        ("account_manager", "string"),
        ("onboarding_date", "string"),
        ("active_flag", "string"),
    ],
    "invoices": [
        ("invoice_id", "string"),
        ("customer_id", "string"),
        ("invoice_date", "string"),
        ("due_date", "string"),
        ("invoice_amount", "double"),
        ("currency", "string"),
        ("status", "string"),
        ("extracted_at", "timestamp"),
    ],
    "payments": [
        ("payment_id", "string"),
        ("invoice_id", "string"),
        ("payment_date", "string"),
        ("payment_amount", "double"),
        ("payment_method", "string"),
        ("extracted_at", "timestamp"),
    ],
    "contracts": [
        ("contract_id", "string"),
        ("customer_id", "string"),
        ("contract_start_date", "string"),
        ("contract_end_date", "string"),
        ("annual_contract_value", "double"),
        ("product_line", "string"),
        ("contract_status", "string"),
    ],
    "cases": [
        ("case_id", "string"),
        ("customer_id", "string"),
        ("case_date", "string"),
        ("case_type", "string"),
        ("case_amount", "double"),
        ("case_status", "string"),
    ],
    "monthly_targets": [
        ("month", "string"),
        ("country", "string"),
        ("product_line", "string"),
        ("target_revenue", "double"),
        ("target_collection_rate", "double"),
    ],
    "close_input": [
        ("month", "string"),
        ("business_unit", "string"),
        ("actual_eur", "string"),
        ("plan_eur", "string"),
        ("owner", "string"),
    ],
    "transactions": [
        ("transaction_id", "string"),
        ("customer_id", "string"),
        ("business_unit", "string"),
        ("region", "string"),
        ("transaction_date", "string"),
        ("amount", "double"),
        ("status_code", "string"),
        ("segment", "string"),
        ("product_group", "string"),
    ],
}

# Primary key of each keyed extract.
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
    "contracts": "contract_id",
    "cases": "case_id",
    "transactions": "transaction_id",
}

# Date columns (yyyy-MM-dd text) per extract.
DATE_COLUMNS: dict[str, list[str]] = {
    "customers": ["onboarding_date"],
    "invoices": ["invoice_date", "due_date"],
    "payments": ["payment_date"],
    "contracts": ["contract_start_date", "contract_end_date"],
    "cases": ["case_date"],
    "monthly_targets": ["month"],
    "close_input": [],
    "transactions": ["transaction_date"],
}

# Money columns (double in the extract, decimal(18,2) once typed).
MONEY_COLUMNS: dict[str, list[str]] = {
    "customers": [],
    "invoices": ["invoice_amount"],
    "payments": ["payment_amount"],
    "contracts": ["annual_contract_value"],
    "cases": ["case_amount"],
    "monthly_targets": ["target_revenue"],
    "close_input": [],
    "transactions": ["amount"],
}

# Columns that must be present for the quality suite's not-null check.
CRITICAL_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_name", "country", "risk_rating"],
    "invoices": ["invoice_id", "customer_id", "invoice_date", "due_date", "invoice_amount"],
    "payments": ["payment_id", "invoice_id", "payment_date", "payment_amount"],
    "contracts": ["contract_id", "customer_id", "contract_start_date", "contract_end_date"],
    "cases": ["case_id", "customer_id", "case_date", "case_status"],
}

# The six receivables extracts, in report order.
RECEIVABLES_TABLES = ["customers", "invoices", "payments", "contracts", "cases", "monthly_targets"]

# Columns each receivables extract is expected to carry; the extraction
# timestamp is bookkeeping and not part of the expected layout.
EXPECTED_COLUMNS: dict[str, list[str]] = {
    name: [c for c, _ in RAW_COLUMNS[name] if c != "extracted_at"] for name in RECEIVABLES_TABLES
}


def raw_columns(table: str) -> list[str]:
    return [c for c, _ in RAW_COLUMNS[table]]
