"""Business exception rules and the numbered exception log.

Each rule returns rows of ``RULE_COLUMNS`` plus sort keys that fix its place
in the log.  The log concatenates the rules in a fixed order and numbers the
rows without gaps using a distributed numbering (range partition, per
partition positions and broadcast offsets), never a single-task window.
Capped rules keep the first rows in stored order with a top-k, which keeps
only k rows per task before merging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, month_label, parse_iso_date
from ledgerline.operators import (
    anti_join_null_safe,
    first_per_key,
    key_counts,
    number_rows,
    semi_join_null_safe,
)
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.extracts import ORD

#: Takes a name and a table, and returns the table, stored or as it is.
Store = Callable[[str, DataFrame], DataFrame]

RULE_COLUMNS = [
    "reporting_month",
    "customer_id",
    "exception_type",
    "severity",
    "description",
    "suggested_action",
    "source_id",
]

LOG_COLUMNS = [
    "reporting_month",
    "customer_id",
    "exception_type",
    "severity",
    "description",
    "suggested_action",
    "exception_id",
]

FULL_LOG_COLUMNS = [
    "exception_id",
    "reporting_month",
    "customer_id",
    "exception_type",
    "severity",
    "source_id",
    "contract_id",
    "description",
    "suggested_action",
]

WORKLIST_SEVERITIES = ("Critical", "High", "Medium", "Low")

# Sort keys of the log: rule number, then within a rule either stored order
# (invoice or payment position, then contract position) or the customer
# table's order (flagged first, larger balance first, then customer id).
_ORD_TYPE = "struct<file:string,block:bigint,row:bigint>"
SORT_KEYS = ["_rule", "_flag_key", "_amount_key", "_text_key", "_ord_key", "_ord_key2"]

# Suggested actions per exception type.
ACTIONS = {
    "Duplicate invoice ID": "Confirm which copy is valid with the billing team and remove the others.",
    "Missing customer data": "Add the customer to the master data or correct the invoice's customer id.",
    "Negative invoice": "Check whether a credit note was intended and correct the invoice amount.",
    "Negative payment": "Check for a refund or reversal and correct the payment record.",
    "Invoice without payment": "Confirm the expected payment date with the customer.",
    "Overdue invoice": "Start the dunning process and contact the account manager.",
    "Payment after due date": "Review the customer's payment terms and reminders.",
    "High overdue ratio": "Escalate the account to collections and review credit limits.",
    "Inactive customer with open invoice": "Confirm the account status and collect the open balance.",
    "Contract expired but invoice active": "Check contract renewal before invoicing further.",
}

#: Type, severity, description and suggested action of each rule's findings, by rule number.
_TEXTS = {
    1: ("Duplicate invoice ID", "Critical", "Invoice %s occurs more than once in the invoice extract.", ACTIONS["Duplicate invoice ID"]),
    2: ("Missing customer data", "Critical", "Invoice %s refers to a customer missing from the customer master.", ACTIONS["Missing customer data"]),
    3: ("Negative amount", "Critical", "Invoice %s has a negative amount.", ACTIONS["Negative invoice"]),
    4: ("Negative amount", "High", "Payment %s has a negative amount.", ACTIONS["Negative payment"]),
    5: ("Invoice without payment", "Medium", "Invoice %s has no recorded payment.", ACTIONS["Invoice without payment"]),
    6: ("Overdue invoice", "High", "Invoice %s is past its due date with a balance outstanding.", ACTIONS["Overdue invoice"]),
    7: ("Payment after due date", "Low", "Invoice %s was paid after its due date.", ACTIONS["Payment after due date"]),
    8: ("High overdue ratio", "High", "Customer %s has more than 30%% of its invoiced amount overdue.", ACTIONS["High overdue ratio"]),
    9: ("Inactive customer with open invoice", "High", "Invoice %s has a balance for an inactive customer.", ACTIONS["Inactive customer with open invoice"]),
    10: ("Contract expired but invoice active", "Medium", "Invoice %s is dated after the end of expired contract %s.", ACTIONS["Contract expired but invoice active"]),
}
_TEXT_COLUMNS = ["exception_type", "severity", "description", "suggested_action"]


def _keys(
    rule: int,
    ord_key: Column | None = None,
    ord_key2: Column | None = None,
    flag_key: Column | None = None,
    amount_key: Column | None = None,
    text_key: Column | None = None,
) -> list[Column]:
    def typed_or_null(c, t):
        return (c if c is not None else F.lit(None)).cast(t)

    return [
        F.lit(rule).alias("_rule"),
        typed_or_null(flag_key, "int").alias("_flag_key"),
        typed_or_null(amount_key, MONEY).alias("_amount_key"),
        typed_or_null(text_key, "string").alias("_text_key"),
        typed_or_null(ord_key, _ORD_TYPE).alias("_ord_key"),
        typed_or_null(ord_key2, _ORD_TYPE).alias("_ord_key2"),
    ]


def _rule_texts(rule: int, source_id: Column, contract_id: Column | None = None) -> list[Column]:
    """The texts of a rule's findings; the description names the record, and the contract if there is one."""
    kind, severity, description, action = _TEXTS[rule]
    named = [F.coalesce(c, F.lit("(missing id)")) for c in (source_id, contract_id) if c is not None]
    return [F.lit(kind), F.lit(severity), F.format_string(description, *named), F.lit(action)]


def _rule_row(month: Column, customer: Column, rule: int, source_id: Column, contract_id: Column | None = None) -> list[Column]:
    return [
        month.cast("string").alias("reporting_month"),
        customer.cast("string").alias("customer_id"),
        *[text.alias(name) for name, text in zip(_TEXT_COLUMNS, _rule_texts(rule, source_id, contract_id))],
        source_id.cast("string").alias("source_id"),
    ]


def _with_texts(findings: DataFrame) -> DataFrame:
    """Findings of all rules with the texts of their rule."""
    source, contract, texts = F.col("source_id"), F.col("contract_id"), {}
    for rule in _TEXTS:
        for name, text in zip(_TEXT_COLUMNS, _rule_texts(rule, source, contract if rule == 10 else None)):
            found = F.col("_rule") == rule
            texts[name] = texts[name].when(found, text) if name in texts else F.when(found, text)
    return findings.withColumns(texts)


def _raw_invoice_month() -> Column:
    return month_label(parse_iso_date(F.col("invoice_date")))


def _first_rows(df: DataFrame, cap: int | None) -> DataFrame:
    """The first ``cap`` rows in the rule's order (all rows when cap is None)."""
    if cap is None:
        return df
    return df.orderBy(*SORT_KEYS).limit(cap)


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def duplicate_invoices(invoices: DataFrame, store: Store = _as_is) -> DataFrame:
    """Every raw invoice row whose id occurs more than once (missing ids are one value).

    ``invoices`` is the raw extract with missing-value texts read as NULL.
    """
    # Only the repeated ids meet the invoices.  Once stored, their size is known, and
    # Spark does not shuffle the invoices for a few of them.
    repeated = key_counts(invoices, ["invoice_id"], "_copies").filter(F.col("_copies") > 1)
    repeated = store("repeated-invoices", repeated.select("invoice_id"))
    return semi_join_null_safe(invoices, repeated, "invoice_id", "invoice_id").select(
        *_rule_row(
            _raw_invoice_month(),
            F.col("customer_id"),
            1,
            F.col("invoice_id"),
        ),
        *_keys(1, ord_key=F.col(ORD)),
    )


def missing_customers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw invoice rows whose customer is absent from the raw customer master."""
    orphans = anti_join_null_safe(invoices, customers, "customer_id", "customer_id")
    return orphans.select(
        *_rule_row(
            _raw_invoice_month(),
            F.col("customer_id"),
            2,
            F.col("invoice_id"),
        ),
        *_keys(2, ord_key=F.col(ORD)),
    )


def negative_invoices(invoices: DataFrame) -> DataFrame:
    """Raw invoice rows with an amount below zero."""
    return invoices.filter(F.col("invoice_amount") < 0).select(
        *_rule_row(
            _raw_invoice_month(),
            F.col("customer_id"),
            3,
            F.col("invoice_id"),
        ),
        *_keys(3, ord_key=F.col(ORD)),
    )


def negative_payments(payments: DataFrame, invoices: DataFrame, store: Store = _as_is) -> DataFrame:
    """Raw payments below zero, attributed to the customer of their invoice.

    The customer is that of the first raw invoice row with the payment's
    invoice id, ``Unknown`` when no invoice has it.
    """
    negative = payments.filter(F.col("payment_amount") < 0).select("payment_id", "invoice_id", "payment_date", ORD)
    negative = store("negative-payments", negative)
    # Only invoices with a negative payment matter: restrict before keeping
    # the first row per id, so the whole invoice table is not shuffled.
    wanted = semi_join_null_safe(invoices.select("invoice_id", "customer_id", ORD), negative, "invoice_id", "invoice_id")
    first_invoice = first_per_key(wanted, ["invoice_id"]).select(
        F.col("invoice_id").alias("_inv"), F.col("customer_id").alias("_cust"), F.lit(True).alias("_found")
    )
    joined = negative.join(first_invoice, negative["invoice_id"].eqNullSafe(first_invoice["_inv"]), "left")
    customer = F.when(F.col("_found"), F.col("_cust")).otherwise(F.lit("Unknown"))
    return joined.select(
        *_rule_row(
            month_label(parse_iso_date(F.col("payment_date"))),
            customer,
            4,
            F.col("payment_id"),
        ),
        *_keys(4, ord_key=F.col(ORD)),
    )


def unpaid_invoices(status: DataFrame, cap: int | None = 80) -> DataFrame:
    """Reconciled invoices with nothing collected, due or not."""
    rows = status.filter(F.col("collected_amount") == 0).select(
        *_rule_row(
            F.col("reporting_month"),
            F.col("customer_id"),
            5,
            F.col("invoice_id"),
        ),
        *_keys(5, ord_key=F.col(ORD)),
    )
    return _first_rows(rows, cap)


def overdue_invoices(status: DataFrame, cap: int | None = 100) -> DataFrame:
    """Reconciled invoices with a balance past their due date."""
    rows = status.filter(F.col("is_overdue")).select(
        *_rule_row(
            F.col("reporting_month"),
            F.col("customer_id"),
            6,
            F.col("invoice_id"),
        ),
        *_keys(6, ord_key=F.col(ORD)),
    )
    return _first_rows(rows, cap)


def late_payments(status: DataFrame, cap: int | None = 80) -> DataFrame:
    """Invoices whose latest payment came after the due date."""
    rows = status.filter(F.col("paid_after_due_date")).select(
        *_rule_row(
            F.col("reporting_month"),
            F.col("customer_id"),
            7,
            F.col("invoice_id"),
        ),
        *_keys(7, ord_key=F.col(ORD)),
    )
    return _first_rows(rows, cap)


def high_overdue_ratios(report: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers whose rounded overdue ratio exceeds the threshold, dated in the as-of month."""
    rows = report.filter(F.col("overdue_ratio") > policy.overdue_threshold)
    return rows.select(
        *_rule_row(
            F.lit(policy.as_of_month),
            F.col("customer_id"),
            8,
            F.col("customer_id"),
        ),
        *_keys(
            8,
            flag_key=F.when(F.col("exception_flag"), F.lit(0)).otherwise(F.lit(1)),
            amount_key=-F.col("outstanding_amount"),
            text_key=F.col("customer_id"),
        ),
    )


def inactive_open_invoices(status: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Invoices with a balance for customers whose clean flag is N."""
    inactive = customers_clean.filter(F.col("active_flag") == "N").select(F.col("customer_id").alias("_cid"))
    rows = status.filter(F.col("outstanding_amount") > 0)
    rows = rows.join(inactive, rows["customer_id"].eqNullSafe(inactive["_cid"]), "left_semi")
    return rows.select(
        *_rule_row(
            F.col("reporting_month"),
            F.col("customer_id"),
            9,
            F.col("invoice_id"),
        ),
        *_keys(9, ord_key=F.col(ORD)),
    )


def expired_contract_invoices(
    status: DataFrame, contracts_clean: DataFrame, cap: int | None = 80, store: Store = _as_is
) -> DataFrame:
    """Invoice and expired-contract pairs of one customer, invoice dated after the contract end.

    Each customer has few contracts, so the equi-join on customer fans out by
    that small factor; the date comparison is a residual condition.
    """
    expired = contracts_clean.filter(
        (F.col("contract_status") == "Expired") & F.col("contract_end_date").isNotNull()
    ).select(
        F.col("contract_id"),
        F.col("customer_id").alias("_cid"),
        F.col("contract_end_date"),
        F.col(ORD).alias("_contract_ord"),
    )
    # Invoices dated before every expired contract's end drop out here, before stored positions are looked up.
    ended = expired.groupBy(F.col("_cid").alias("_ended_cid")).agg(F.min("contract_end_date").alias("_first_end"))
    ended = store("ended-contracts", ended)
    status = status.join(
        ended,
        status["customer_id"].eqNullSafe(ended["_ended_cid"]) & (status["invoice_date"] > ended["_first_end"]),
        "left_semi",
    )
    pairs = status.join(
        expired,
        status["customer_id"].eqNullSafe(expired["_cid"])
        & (status["invoice_date"] > expired["contract_end_date"]),
        "inner",
    )
    rows = pairs.select(
        *_rule_row(
            F.col("reporting_month"),
            F.col("customer_id"),
            10,
            F.col("invoice_id"),
            F.col("contract_id"),
        ),
        F.col("contract_id"),
        *_keys(10, ord_key=F.col(ORD), ord_key2=F.col("_contract_ord")),
    )
    return _first_rows(rows, cap)


def exception_rules(
    raw_invoices: DataFrame,
    raw_customers: DataFrame,
    raw_payments: DataFrame,
    status: DataFrame,
    customers_clean: DataFrame,
    contracts_clean: DataFrame,
    report: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    store: Store = _as_is,
) -> list[DataFrame]:
    """The ten rule outputs in log order (``source_id``; rule 10 also ``contract_id``).

    ``store`` may store the small tables that rules look up in the invoices.
    """
    return [
        duplicate_invoices(raw_invoices, store),
        missing_customers(raw_invoices, raw_customers),
        negative_invoices(raw_invoices),
        negative_payments(raw_payments, raw_invoices, store),
        unpaid_invoices(status, policy.cap_unpaid),
        overdue_invoices(status, policy.cap_overdue),
        late_payments(status, policy.cap_late_payment),
        high_overdue_ratios(report, policy),
        inactive_open_invoices(status, customers_clean),
        expired_contract_invoices(status, contracts_clean, policy.cap_expired_contract, store),
    ]


def _logged(rules: list[DataFrame], policy: Policy) -> DataFrame:
    cols = [*RULE_COLUMNS, "contract_id", *SORT_KEYS]
    union = None
    for r in rules:
        part = r if "contract_id" in r.columns else r.withColumn("contract_id", F.lit(None).cast("string"))
        part = part.select(*cols)
        union = part if union is None else union.unionByName(part)
    return union.filter(F.col("severity").isin(*policy.severities))


def logged_customers(rules: list[DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct customer ids the exception log will hold (numbering does not change the set)."""
    return _logged(rules, policy).select("customer_id").distinct()


def exception_log(rules: list[DataFrame], policy: Policy = DEFAULT_POLICY, sources: bool = False) -> DataFrame:
    """Concatenate rule outputs in order and number them EXC00001, EXC00002, ... without gaps.

    With ``sources`` each row also names the record and contract it is about.
    """
    # Numbering stores and sorts the findings, so their long texts are added after it.
    findings = _logged(rules, policy).drop(*_TEXT_COLUMNS)
    numbered = _with_texts(number_rows(findings, [F.col(k).asc_nulls_first() for k in SORT_KEYS], "_n"))
    number = F.format_string("EXC%05d", F.col("_n")).alias("exception_id")
    return numbered.select(number, *FULL_LOG_COLUMNS[1:]) if sources else numbered.select(*RULE_COLUMNS[:-1], number)


def worklist(report: DataFrame, rules: list[DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers with findings, their balances and the number of findings by severity."""
    found = _logged(rules, policy).groupBy(F.col("customer_id").alias("_cid")).agg(
        *[F.count_if(F.col("severity") == s).cast("long").alias(f"{s.lower()}_exceptions") for s in WORKLIST_SEVERITIES]
    )
    status = F.col("reporting_status")
    return report.join(found, report["customer_id"].eqNullSafe(found["_cid"])).select(
        "customer_id",
        "account_manager",
        "customer_name",
        F.when(status == "Ready", F.lit("Review exceptions")).otherwise(status).alias("reporting_status"),
        "outstanding_amount",
        "overdue_amount",
        *[f"{s.lower()}_exceptions" for s in WORKLIST_SEVERITIES],
    )


def flag_customers(report: DataFrame, log: DataFrame) -> DataFrame:
    """Customers present in the exception log move from Ready to Review exceptions.

    ``log`` is the exception log or any table of its customer ids; its
    distinct customers are joined back on the customer id (a missing id
    matches a missing id).
    """
    flagged = log.select(F.col("customer_id").alias("_cid")).distinct().withColumn("_in_log", F.lit(True))
    joined = report.join(flagged, report["customer_id"].eqNullSafe(flagged["_cid"]), "left")
    status = (
        F.when((F.col("reporting_status") == "Ready") & F.coalesce(F.col("_in_log"), F.lit(False)),
               F.lit("Review exceptions"))
        .otherwise(F.col("reporting_status"))
    )
    return joined.withColumn("reporting_status", status).withColumn(
        "exception_flag", F.col("reporting_status") != "Ready"
    ).drop("_cid", "_in_log")
