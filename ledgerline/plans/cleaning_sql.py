"""DuckDB statements of the cleaned and reconciled tables."""

from __future__ import annotations

from ledgerline.plans.sql_text import typed_select, with_ctes

_CUSTOMERS = [
    ("customer_id", "text"),
    ("customer_name", "text"),
    ("country", "text"),
    ("industry", "text"),
    ("company_size", "text"),
    ("risk_rating", "text"),
    ("account_manager", "text"),
    ("onboarding_date", "date"),
    ("active_flag", "text"),
]
_INVOICES = [
    ("invoice_id", "text"),
    ("customer_id", "text"),
    ("invoice_date", "date"),
    ("due_date", "date"),
    ("invoice_amount", "money"),
    ("currency", "text"),
    ("status", "text"),
]
_PAYMENTS = [
    ("payment_id", "text"),
    ("invoice_id", "text"),
    ("payment_date", "date"),
    ("payment_amount", "money"),
    ("payment_method", "text"),
]
_CONTRACTS = [
    ("contract_id", "text"),
    ("customer_id", "text"),
    ("contract_start_date", "date"),
    ("contract_end_date", "date"),
    ("annual_contract_value", "money"),
    ("product_line", "text"),
    ("contract_status", "text"),
]
_CASES = [
    ("case_id", "text"),
    ("customer_id", "text"),
    ("case_date", "date"),
    ("case_type", "text"),
    ("case_amount", "money"),
    ("case_status", "text"),
]


def _first(table: str, key: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _ord) = 1"


# Typed raw extracts and the cleaning cascade, as common table expressions.
CLEANING_CTES = [
    ("customers_t", typed_select("customers", _CUSTOMERS)),
    ("invoices_t", typed_select("invoices", _INVOICES)),
    ("payments_t", typed_select("payments", _PAYMENTS)),
    ("contracts_t", typed_select("contracts", _CONTRACTS)),
    ("cases_t", typed_select("cases", _CASES)),
    (
        "clean_customers",
        "SELECT customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
        "onboarding_date, CASE WHEN active_flag IN ('Y', 'N') THEN active_flag ELSE 'N' END AS active_flag, _ord "
        f"FROM ({_first('customers_t', 'customer_id')})",
    ),
    (
        "clean_contracts",
        "SELECT contract_id, customer_id, contract_start_date, contract_end_date, "
        "CASE WHEN annual_contract_value < 0 THEN 0.00::DECIMAL(18,2) ELSE annual_contract_value END "
        "AS annual_contract_value, product_line, contract_status, _ord "
        f"FROM ({_first('contracts_t', 'contract_id')}) k "
        "WHERE EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM k.customer_id)",
    ),
    (
        "clean_invoices",
        "SELECT invoice_id, customer_id, invoice_date, due_date, invoice_amount, currency, status, _ord "
        f"FROM ({_first('invoices_t', 'invoice_id')}) i "
        "WHERE invoice_amount IS NOT NULL AND invoice_amount >= 0 AND invoice_date IS NOT NULL "
        "AND due_date IS NOT NULL AND due_date >= invoice_date AND status IN ('Open', 'Paid', 'Cancelled') "
        "AND EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM i.customer_id)",
    ),
    (
        "clean_payments",
        "SELECT payment_id, invoice_id, payment_date, payment_amount, payment_method, _ord "
        f"FROM ({_first('payments_t', 'payment_id')}) p "
        "WHERE payment_amount IS NOT NULL AND payment_amount >= 0 AND payment_date IS NOT NULL "
        "AND EXISTS (SELECT 1 FROM clean_invoices i WHERE i.invoice_id IS NOT DISTINCT FROM p.invoice_id)",
    ),
    (
        "clean_cases",
        "SELECT case_id, customer_id, case_date, case_type, case_amount, case_status, _ord "
        f"FROM ({_first('cases_t', 'case_id')}) s "
        "WHERE case_date IS NOT NULL "
        "AND EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id)",
    ),
    (
        "payment_totals",
        "SELECT invoice_id, SUM(payment_amount) AS paid, MAX(payment_date) AS last_paid "
        "FROM clean_payments GROUP BY invoice_id",
    ),
    (
        "status",
        "SELECT i.invoice_id, i.customer_id, i.invoice_date, i.due_date, i.invoice_amount, i.currency, i.status, "
        "COALESCE(p.paid, 0)::DECIMAL(18,2) AS collected_amount, p.last_paid AS payment_date, "
        "GREATEST(i.invoice_amount - COALESCE(p.paid, 0), 0)::DECIMAL(18,2) AS outstanding_amount, "
        "CAST(datediff('day', i.invoice_date, p.last_paid) AS INTEGER) AS days_to_payment, "
        "strftime(i.invoice_date, '%Y-%m') AS reporting_month, "
        "COALESCE(p.paid, 0) >= i.invoice_amount AS is_paid, "
        "(GREATEST(i.invoice_amount - COALESCE(p.paid, 0), 0) > 0 AND i.due_date < DATE '2025-12-31') AS is_overdue, "
        "COALESCE(p.last_paid > i.due_date, FALSE) AS paid_after_due_date, i._ord "
        "FROM clean_invoices i LEFT JOIN payment_totals p ON i.invoice_id = p.invoice_id",
    ),
]


def _clean(name: str, columns: str) -> str:
    return with_ctes(CLEANING_CTES, f"SELECT {columns} FROM {name}")


CLEAN_CUSTOMERS_SQL = _clean(
    "clean_customers",
    "customer_id, customer_name, country, industry, company_size, risk_rating, account_manager, "
    "onboarding_date, active_flag",
)
CLEAN_CONTRACTS_SQL = _clean(
    "clean_contracts",
    "contract_id, customer_id, contract_start_date, contract_end_date, annual_contract_value, product_line, "
    "contract_status",
)
CLEAN_INVOICES_SQL = _clean(
    "clean_invoices", "invoice_id, customer_id, invoice_date, due_date, invoice_amount, currency, status"
)
CLEAN_PAYMENTS_SQL = _clean("clean_payments", "payment_id, invoice_id, payment_date, payment_amount, payment_method")
CLEAN_CASES_SQL = _clean("clean_cases", "case_id, customer_id, case_date, case_type, case_amount, case_status")
INVOICE_PAYMENT_STATUS_SQL = _clean(
    "status",
    "invoice_id, customer_id, invoice_date, due_date, invoice_amount, currency, status, collected_amount, "
    "payment_date, outstanding_amount, days_to_payment, reporting_month, is_paid, is_overdue, paid_after_due_date",
)

# First raw invoice row per invoice id (missing ids are one value), columns as stored.
FIRST_INVOICE_ROWS_SQL = (
    "SELECT invoice_id, customer_id, invoice_date, due_date, invoice_amount, currency, status, extracted_at "
    "FROM (SELECT *, row_number() OVER () AS _ord FROM invoices) "
    "QUALIFY row_number() OVER (PARTITION BY CASE WHEN invoice_id IN "
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE invoice_id END "
    "ORDER BY _ord) = 1"
)
