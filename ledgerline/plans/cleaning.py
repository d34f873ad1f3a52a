"""Cleaning and reconciliation of the receivables extracts.

Each cleaner first keeps the first row per key in stored order and filters
afterwards, so an invalid first copy also removes a valid later copy.  Parents
are the cleaned tables, so rejections cascade from customers to invoices to
payments.  Referential checks compare keys exactly, and a missing key matches a
missing key.

Inputs are raw or typed extracts.  Rows are typed (see
:func:`ledgerline.sources.typed`) before the sort and shuffle that keep the
first row per key, as dates are smaller than their texts.  Outputs keep
``_ord``, the stored position of the surviving row, for order-dependent
reports downstream.  :func:`published` drops it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, missing_to_null, month_label
from ledgerline.operators import first_per_key, semi_join_null_safe
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.extracts import ORD, typed
from ledgerline.sources.sinks import materialize

CLEAN_COLUMNS = {
    "clean_customers": [
        "customer_id",
        "customer_name",
        "country",
        "industry",
        "company_size",
        "risk_rating",
        "account_manager",
        "onboarding_date",
        "active_flag",
    ],
    "clean_contracts": [
        "contract_id",
        "customer_id",
        "contract_start_date",
        "contract_end_date",
        "annual_contract_value",
        "product_line",
        "contract_status",
    ],
    "clean_invoices": [
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "invoice_amount",
        "currency",
        "status",
    ],
    "clean_payments": ["payment_id", "invoice_id", "payment_date", "payment_amount", "payment_method"],
    "clean_cases": ["case_id", "customer_id", "case_date", "case_type", "case_amount", "case_status"],
}

STATUS_COLUMNS = CLEAN_COLUMNS["clean_invoices"] + [
    "collected_amount",
    "payment_date",
    "outstanding_amount",
    "days_to_payment",
    "reporting_month",
    "is_paid",
    "is_overdue",
    "paid_after_due_date",
]


def first_typed(df: DataFrame, table: str, key: str) -> DataFrame:
    """First row per key (missing-value texts of the key are one NULL key), then typed."""
    return first_per_key(typed(df, table), [key])


def published(df: DataFrame, columns: list[str]) -> DataFrame:
    """The documented columns of a cleaned table, without bookkeeping columns."""
    return df.select(*columns)


def clean_customers(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per customer id; any flag other than exactly Y or N becomes N."""
    first = first_typed(customers, "customers", "customer_id")
    flag = F.col("active_flag")
    return first.withColumn(
        "active_flag",
        F.when(flag.isin(*policy.active_flags), flag).otherwise(F.lit("N")),
    ).select(*CLEAN_COLUMNS["clean_customers"], ORD)


def customer_flags(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean customer id, active flag and risk rating only.

    The same rows as :func:`clean_customers` restricted to three columns; the
    first row per key does not depend on the other columns, so the scan reads
    only these.
    """
    first = first_typed(customers.select("customer_id", "active_flag", "risk_rating", ORD), "customers", "customer_id")
    flag = F.col("active_flag")
    return first.select(
        "customer_id",
        F.when(flag.isin(*policy.active_flags), flag).otherwise(F.lit("N")).alias("active_flag"),
        "risk_rating",
    )


def customer_keys(customers: DataFrame) -> DataFrame:
    """The ids of the clean customer master: every distinct raw id, missing-value texts as NULL."""
    return customers.select(missing_to_null("customer_id").alias("customer_id")).distinct()


def clean_contracts(contracts: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """First copy per contract id, of a known customer; negative values floored at 0."""
    first = first_typed(contracts, "contracts", "contract_id")
    kept = semi_join_null_safe(first, customers_clean, "customer_id", "customer_id")
    value = F.col("annual_contract_value")
    return kept.withColumn(
        "annual_contract_value",
        F.when(value < 0, F.lit(0).cast(MONEY)).otherwise(value),
    ).select(*CLEAN_COLUMNS["clean_contracts"], ORD)


def clean_invoices(invoices: DataFrame, customers_clean: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First copy per invoice id, kept only when it is valid in every respect.

    Valid means: known customer, amount present and not negative, both dates
    valid with the due date not before the invoice date, and an accepted status.
    """
    first = first_typed(invoices.drop("extracted_at"), "invoices", "invoice_id")
    valid = first.filter(
        F.col("invoice_amount").isNotNull()
        & (F.col("invoice_amount") >= 0)
        & F.col("invoice_date").isNotNull()
        & F.col("due_date").isNotNull()
        & (F.col("due_date") >= F.col("invoice_date"))
        & F.col("status").isin(*policy.invoice_statuses)
    )
    kept = semi_join_null_safe(valid, customers_clean, "customer_id", "customer_id")
    return kept.select(*CLEAN_COLUMNS["clean_invoices"], ORD)


def valid_payments(payments: DataFrame) -> DataFrame:
    """First copy per payment id, kept when its amount and date are valid (any invoice)."""
    first = first_typed(payments.drop("extracted_at"), "payments", "payment_id")
    return first.filter(
        F.col("payment_amount").isNotNull()
        & (F.col("payment_amount") >= 0)
        & F.col("payment_date").isNotNull()
    )


def clean_payments(payments: DataFrame, invoices_clean: DataFrame, with_customer: bool = False) -> DataFrame:
    """First copy per payment id, for a clean invoice, with a valid amount and date.

    ``with_customer`` adds the ``customer_id`` of the invoice, from the same join.
    """
    valid, columns = valid_payments(payments), [*CLEAN_COLUMNS["clean_payments"], ORD]
    if with_customer:
        owners = invoices_clean.select(F.col("invoice_id").alias("_invoice"), "customer_id")
        return valid.join(owners, F.col("invoice_id").eqNullSafe(F.col("_invoice"))).select(*columns, "customer_id")
    return semi_join_null_safe(valid, invoices_clean, "invoice_id", "invoice_id", unique=True).select(*columns)


def clean_cases(cases: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """First copy per case id, of a known customer, with a valid case date."""
    first = first_typed(cases, "cases", "case_id")
    valid = first.filter(F.col("case_date").isNotNull())
    kept = semi_join_null_safe(valid, customers_clean, "customer_id", "customer_id")
    return kept.select(*CLEAN_COLUMNS["clean_cases"], ORD)


def payment_totals(payments_clean: DataFrame) -> DataFrame:
    """Per invoice id: collected amount and latest payment date."""
    return payments_clean.groupBy("invoice_id").agg(
        F.sum("payment_amount").cast(MONEY).alias("collected_amount"),
        F.max("payment_date").alias("payment_date"),
    )


def reconcile(invoices_clean: DataFrame, totals: DataFrame, as_of: dt.date) -> DataFrame:
    """Attach payment totals to invoices and derive balances and flags.

    ``totals`` has one row per invoice id with ``collected_amount`` and
    ``payment_date``.  The join is plain equality, so an invoice without an id
    collects nothing.
    """
    return with_balances(invoices_clean.join(totals, "invoice_id", "left"), as_of)


def with_balances(joined: DataFrame, as_of: dt.date) -> DataFrame:
    """Balances and flags of invoices with their ``collected_amount`` and ``payment_date``; null if there is none."""
    collected = F.coalesce(F.col("collected_amount"), F.lit(0).cast(MONEY))
    outstanding = F.greatest(F.col("invoice_amount") - collected, F.lit(0)).cast(MONEY)
    return joined.select(
        *CLEAN_COLUMNS["clean_invoices"],
        collected.cast(MONEY).alias("collected_amount"),
        F.col("payment_date"),
        outstanding.alias("outstanding_amount"),
        F.datediff(F.col("payment_date"), F.col("invoice_date")).alias("days_to_payment"),
        month_label("invoice_date").alias("reporting_month"),
        (collected >= F.col("invoice_amount")).alias("is_paid"),
        ((outstanding > 0) & (F.col("due_date") < F.lit(as_of))).alias("is_overdue"),
        F.coalesce(F.col("payment_date") > F.col("due_date"), F.lit(False)).alias("paid_after_due_date"),
        *[c for c in joined.columns if c == ORD],
    )


def invoice_payment_status(
    invoices_clean: DataFrame, payments_clean: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row per clean invoice with collected, outstanding, timing and flags.

    Collected is the sum of clean payments (not capped), the payment date the
    latest one; payments dated after the cut-off still count.
    """
    return reconcile(invoices_clean, payment_totals(payments_clean), policy.as_of)


class CleanTables:
    """The cleaned receivables tables of one set of extracts, built once."""

    def __init__(self, extracts, policy: Policy = DEFAULT_POLICY):
        self.x = extracts
        self.policy = policy
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: clean_customers(self.x.raw("customers"), self.policy))

    @property
    def customer_keys(self) -> DataFrame:
        return self._get("customer_keys", lambda: customer_keys(self.x.raw("customers")))

    @property
    def customer_flags(self) -> DataFrame:
        return self._get("customer_flags", lambda: customer_flags(self.x.raw("customers"), self.policy))

    @property
    def contracts(self) -> DataFrame:
        return self._get("contracts", lambda: clean_contracts(self.x.raw("contracts"), self.customer_keys))

    @property
    def invoices(self) -> DataFrame:
        return self._get(
            "invoices", lambda: clean_invoices(self.x.raw("invoices"), self.customer_keys, self.policy)
        )

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: clean_payments(self.x.raw("payments"), self.invoices))

    @property
    def customer_payments(self) -> DataFrame:
        """Clean payments with the customer of their invoice."""
        return self._get(
            "customer_payments", lambda: clean_payments(self.x.raw("payments"), self.invoices, with_customer=True)
        )

    @property
    def cases(self) -> DataFrame:
        return self._get("cases", lambda: clean_cases(self.x.raw("cases"), self.customer_keys))

    @property
    def status(self) -> DataFrame:
        # Totals of valid first-copy payments joined to clean invoices equal
        # those of clean payments: the join itself keeps only clean invoices'
        # payments, so clean invoices are not derived a second time.
        return self._get(
            "status",
            lambda: reconcile(
                self.invoices,
                payment_totals(valid_payments(self.x.raw("payments"))),
                self.policy.as_of,
            ),
        )

    def use(self, name: str, stored: DataFrame) -> None:
        """Build later tables from ``stored``, a stored copy of the named table."""
        self._cache[name] = stored
        if name == "customers":
            self._cache["customer_keys"] = stored.select("customer_id")
            self._cache["customer_flags"] = stored.select("customer_id", "active_flag", "risk_rating")
        if name == "payments":
            self._cache["status"] = reconcile(self.invoices, payment_totals(stored), self.policy.as_of)

    def store(self, name: str) -> None:
        """Store the named table with its rows' positions, as several others are built from it."""
        self.use(name, materialize(getattr(self, name), name))
