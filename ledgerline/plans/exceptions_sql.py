"""DuckDB statements of the exception rules, the numbered log and the flagged customers."""

from __future__ import annotations

from ledgerline.plans.kpis_sql import KPI_CTES
from ledgerline.plans.sql_text import dte, txt, with_ctes

_ACTIONS = {
    "dup": "Confirm which copy is valid with the billing team and remove the others.",
    "missing": "Add the customer to the master data or correct the invoice's customer id.",
    "neg_inv": "Check whether a credit note was intended and correct the invoice amount.",
    "neg_pay": "Check for a refund or reversal and correct the payment record.",
    "unpaid": "Confirm the expected payment date with the customer.",
    "overdue": "Start the dunning process and contact the account manager.",
    "late": "Review the customer's payment terms and reminders.",
    "ratio": "Escalate the account to collections and review credit limits.",
    "inactive": "Confirm the account status and collect the open balance.",
    "expired": "Check contract renewal before invoicing further.",
}


def _q(text: str) -> str:
    """SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _id(c: str) -> str:
    return f"COALESCE({c}, '(missing id)')"


def _raw_month(c: str) -> str:
    return f"strftime({dte(c)}, '%Y-%m')"


RULE_CTES = KPI_CTES + [
    ("invoices_n", f"SELECT {txt('invoice_id')} AS invoice_id, {txt('customer_id')} AS customer_id, "
                   f"{txt('invoice_date')} AS invoice_date, invoice_amount, row_number() OVER () AS _ord "
                   "FROM invoices"),
    ("payments_n", f"SELECT {txt('payment_id')} AS payment_id, {txt('invoice_id')} AS invoice_id, "
                   f"{txt('payment_date')} AS payment_date, payment_amount, row_number() OVER () AS _ord "
                   "FROM payments"),
    ("customers_n", f"SELECT DISTINCT {txt('customer_id')} AS customer_id FROM customers"),
    (
        "rule1",
        f"SELECT {_raw_month('invoice_date')} AS reporting_month, customer_id, 'Duplicate invoice ID' AS exception_type, "
        "'Critical' AS severity, "
        f"printf('Invoice %s occurs more than once in the invoice extract.', {_id('invoice_id')}) AS description, "
        f"{_q(_ACTIONS['dup'])} AS suggested_action, invoice_id AS source_id, 1 AS r, NULL::INT AS k1, "
        "NULL::DECIMAL(18,2) AS k2, NULL::VARCHAR AS k3, _ord AS k4, NULL::BIGINT AS k5 "
        "FROM (SELECT *, COUNT(*) OVER (PARTITION BY invoice_id) AS n FROM invoices_n) WHERE n > 1",
    ),
    (
        "rule2(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        f"SELECT {_raw_month('invoice_date')}, customer_id, 'Missing customer data', 'Critical', "
        f"printf('Invoice %s refers to a customer missing from the customer master.', {_id('invoice_id')}), "
        f"{_q(_ACTIONS['missing'])}, invoice_id, 2, NULL, NULL, NULL, _ord, NULL FROM invoices_n i "
        "WHERE NOT EXISTS (SELECT 1 FROM customers_n c WHERE c.customer_id IS NOT DISTINCT FROM i.customer_id)",
    ),
    (
        "rule3(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        f"SELECT {_raw_month('invoice_date')}, customer_id, 'Negative amount', 'Critical', "
        f"printf('Invoice %s has a negative amount.', {_id('invoice_id')}), {_q(_ACTIONS['neg_inv'])}, invoice_id, "
        "3, NULL, NULL, NULL, _ord, NULL FROM invoices_n WHERE invoice_amount < 0",
    ),
    (
        "first_invoice",
        "SELECT invoice_id, customer_id FROM invoices_n "
        "QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _ord) = 1",
    ),
    (
        "rule4(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        f"SELECT {_raw_month('p.payment_date')}, "
        "CASE WHEN EXISTS (SELECT 1 FROM first_invoice f WHERE f.invoice_id IS NOT DISTINCT FROM p.invoice_id) "
        "THEN (SELECT f.customer_id FROM first_invoice f WHERE f.invoice_id IS NOT DISTINCT FROM p.invoice_id) "
        "ELSE 'Unknown' END, 'Negative amount', 'High', "
        f"printf('Payment %s has a negative amount.', {_id('p.payment_id')}), {_q(_ACTIONS['neg_pay'])}, "
        "p.payment_id, 4, NULL, NULL, NULL, p._ord, NULL FROM payments_n p WHERE p.payment_amount < 0",
    ),
    (
        "rule5(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        "SELECT reporting_month, customer_id, 'Invoice without payment', 'Medium', "
        f"printf('Invoice %s has no recorded payment.', {_id('invoice_id')}), {_q(_ACTIONS['unpaid'])}, invoice_id, "
        "5, NULL, NULL, NULL, _ord, NULL FROM status WHERE collected_amount = 0 ORDER BY _ord LIMIT 80",
    ),
    (
        "rule6(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        "SELECT reporting_month, customer_id, 'Overdue invoice', 'High', "
        f"printf('Invoice %s is past its due date with a balance outstanding.', {_id('invoice_id')}), "
        f"{_q(_ACTIONS['overdue'])}, invoice_id, 6, NULL, NULL, NULL, _ord, NULL FROM status WHERE is_overdue "
        "ORDER BY _ord LIMIT 100",
    ),
    (
        "rule7(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        "SELECT reporting_month, customer_id, 'Payment after due date', 'Low', "
        f"printf('Invoice %s was paid after its due date.', {_id('invoice_id')}), {_q(_ACTIONS['late'])}, "
        "invoice_id, 7, NULL, NULL, NULL, _ord, NULL FROM status WHERE paid_after_due_date ORDER BY _ord LIMIT 80",
    ),
    (
        "rule8(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        "SELECT '2025-12', customer_id, 'High overdue ratio', 'High', "
        f"printf('Customer %s has more than 30%% of its invoiced amount overdue.', {_id('customer_id')}), "
        f"{_q(_ACTIONS['ratio'])}, customer_id, 8, CASE WHEN reporting_status <> 'Ready' THEN 0 ELSE 1 END, "
        "-outstanding_amount, customer_id, NULL, NULL FROM customer_report WHERE overdue_ratio > 0.30",
    ),
    (
        "rule9(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5)",
        "SELECT s.reporting_month, s.customer_id, 'Inactive customer with open invoice', 'High', "
        f"printf('Invoice %s has a balance for an inactive customer.', {_id('s.invoice_id')}), "
        f"{_q(_ACTIONS['inactive'])}, s.invoice_id, 9, NULL, NULL, NULL, s._ord, NULL FROM status s "
        "WHERE s.outstanding_amount > 0 AND EXISTS (SELECT 1 FROM clean_customers c "
        "WHERE c.active_flag = 'N' AND c.customer_id IS NOT DISTINCT FROM s.customer_id)",
    ),
    (
        "rule10(reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id, r, k1, k2, k3, k4, k5, contract_id)",
        "SELECT s.reporting_month, s.customer_id, 'Contract expired but invoice active', 'Medium', "
        f"printf('Invoice %s is dated after the end of expired contract %s.', {_id('s.invoice_id')}, "
        f"{_id('k.contract_id')}), {_q(_ACTIONS['expired'])}, s.invoice_id, 10, NULL, NULL, NULL, s._ord, k._ord, "
        "k.contract_id FROM status s JOIN clean_contracts k ON s.customer_id IS NOT DISTINCT FROM k.customer_id "
        "AND k.contract_status = 'Expired' AND s.invoice_date > k.contract_end_date "
        "ORDER BY s._ord, k._ord LIMIT 80",
    ),
]

_RULE_COLS = "reporting_month, customer_id, exception_type, severity, description, suggested_action, source_id"


def _rule_sql(n: int) -> str:
    extra = ", contract_id" if n == 10 else ""
    return with_ctes(RULE_CTES, f"SELECT {_RULE_COLS}{extra} FROM rule{n}")


EXC_DUPLICATE_INVOICE_SQL = _rule_sql(1)
EXC_MISSING_CUSTOMER_SQL = _rule_sql(2)
EXC_NEGATIVE_INVOICE_SQL = _rule_sql(3)
EXC_NEGATIVE_PAYMENT_SQL = _rule_sql(4)
EXC_UNPAID_INVOICE_SQL = _rule_sql(5)
EXC_OVERDUE_INVOICE_SQL = _rule_sql(6)
EXC_LATE_PAYMENT_SQL = _rule_sql(7)
EXC_HIGH_OVERDUE_RATIO_SQL = _rule_sql(8)
EXC_INACTIVE_OPEN_INVOICE_SQL = _rule_sql(9)
EXC_EXPIRED_CONTRACT_SQL = _rule_sql(10)

LOG_CTES = RULE_CTES + [
    (
        "all_rules",
        " UNION ALL ".join(
            f"SELECT reporting_month, customer_id, exception_type, severity, description, suggested_action, "
            f"r, k1, k2, k3, k4, k5 FROM rule{n}"
            for n in range(1, 11)
        ),
    ),
    (
        "exception_log",
        "SELECT reporting_month, customer_id, exception_type, severity, description, suggested_action, "
        "printf('EXC%05d', row_number() OVER (ORDER BY r, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, "
        "k4 NULLS FIRST, k5 NULLS FIRST)) AS exception_id FROM all_rules "
        "WHERE severity IN ('Low', 'Medium', 'High', 'Critical')",
    ),
    (
        "flagged",
        "SELECT r.customer_id, r.customer_name, r.country, r.industry, r.company_size, r.risk_rating, "
        "r.account_manager, r.total_invoice_amount, r.collected_amount, r.outstanding_amount, r.overdue_amount, "
        "r.overdue_ratio, r.avg_days_to_payment, r.contract_value, r.active_contracts, r.open_cases, "
        "CASE WHEN r.reporting_status = 'Ready' AND EXISTS (SELECT 1 FROM exception_log e "
        "WHERE e.customer_id IS NOT DISTINCT FROM r.customer_id) THEN 'Review exceptions' "
        "ELSE r.reporting_status END AS reporting_status FROM customer_report r",
    ),
]

EXCEPTION_REPORT_SQL = with_ctes(LOG_CTES, "SELECT * FROM exception_log")
FLAG_CUSTOMERS_SQL = with_ctes(
    LOG_CTES, "SELECT *, reporting_status <> 'Ready' AS exception_flag FROM flagged"
)
