"""SQL-style reporting marts over the typed raw extracts.

These marts follow relational semantics rather than the cleaning stage's:
no deduplication or status filter, comparisons with NULL are false and
equality joins never match NULL.  Repeated invoice ids each stay, each getting
the full payment total of its id; a customer present n times in the master
joins n times.  Ratios are exact decimal quotients rounded half-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, exceeds_share
from ledgerline.operators import number_rows
from ledgerline.policy import DEFAULT_POLICY, Policy

BASE_COLUMNS = [
    "customer_id",
    "customer_name",
    "country",
    "industry",
    "company_size",
    "risk_rating",
    "account_manager",
    "invoice_id",
    "reporting_month",
    "invoice_amount",
    "collected_amount",
    "outstanding_amount",
    "overdue_amount",
    "latest_payment_date",
    "due_date",
]

RANK_GROUP = ["customer_id", "customer_name", "country", "industry", "risk_rating"]
EXPORT_GROUP = ["customer_id", "customer_name", "country", "industry", "company_size", "risk_rating", "account_manager"]

# Fixed texts of the SQL-style exception list, per exception type.
MART_EXCEPTION_TEXT = {
    "Invoice without payment": (
        "Invoice has no payment recorded against it.",
        "Confirm the expected payment date with the customer.",
    ),
    "Overdue invoice": (
        "The due date has passed and part of the invoice is still unpaid.",
        "Follow up with the account manager on the overdue balance.",
    ),
    "High overdue ratio": (
        "More than 30% of the customer's invoiced amount is overdue.",
        "Prioritise the customer in collections and review credit terms.",
    ),
}


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as an exact decimal quotient rounded half-up to 4 places; NULL on 0."""
    return F.round(F.try_divide(numerator, F.nullif(denominator, F.lit(0))), 4).cast("double")


def invoice_controls(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of raw invoice control counts."""
    counts = invoices.agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if(F.col("invoice_id").isNull() | F.col("customer_id").isNull()).alias("missing_key_records"),
        F.count_if(F.col("invoice_amount") < 0).alias("negative_amount_records"),
        F.count_if(F.col("due_date") < F.col("invoice_date")).alias("invalid_due_date_records"),
    )
    duplicated = (
        invoices.groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("duplicate_invoice_records"))
    )
    known = customers.select(F.col("customer_id").alias("_cid")).distinct()
    orphans = invoices.join(known, invoices["customer_id"] == known["_cid"], "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_invoice_records")
    )
    # The two other counts are single values, attached as scalar subqueries.
    return (
        counts.select(
            "*",
            duplicated.scalar().alias("duplicate_invoice_records"),
            orphans.scalar().alias("orphan_invoice_records"),
        )
        .select(
            F.lit("invoices").alias("table_name"),
            *[
                F.col(c).cast("long").alias(c)
                for c in [
                    "records_checked",
                    "missing_key_records",
                    "negative_amount_records",
                    "invalid_due_date_records",
                    "duplicate_invoice_records",
                    "orphan_invoice_records",
                ]
            ],
        )
    )


def reporting_base(
    invoices: DataFrame, payments: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Valid-amount invoices with customer attributes and non-negative payment totals.

    Payments are joined first, so that customers' texts are moved only once.
    """
    valid = invoices.filter((F.col("invoice_amount") >= 0) & (F.col("due_date") >= F.col("invoice_date")))
    paid = (
        payments.filter(F.col("payment_amount") >= 0)
        .groupBy("invoice_id")
        .agg(
            F.sum("payment_amount").alias("_collected"),
            F.max("payment_date").alias("latest_payment_date"),
        )
        .withColumnRenamed("invoice_id", "_pid")
    )
    attrs = customers.select(*EXPORT_GROUP).withColumnRenamed("customer_id", "_cid")
    joined = valid.join(paid, valid["invoice_id"] == paid["_pid"], "left").join(
        attrs, valid["customer_id"] == attrs["_cid"], "inner"
    )
    collected = F.coalesce(F.col("_collected"), _zero()).cast(MONEY)
    outstanding = F.greatest(F.col("invoice_amount") - collected, _zero()).cast(MONEY)
    overdue = F.when(
        (collected < F.col("invoice_amount")) & (F.col("due_date") < F.lit(as_of)), outstanding
    ).otherwise(_zero())
    return joined.select(
        F.col("customer_id"),
        "customer_name",
        "country",
        "industry",
        "company_size",
        "risk_rating",
        "account_manager",
        "invoice_id",
        F.trunc("invoice_date", "month").alias("reporting_month"),
        F.col("invoice_amount").cast(MONEY).alias("invoice_amount"),
        collected.alias("collected_amount"),
        outstanding.alias("outstanding_amount"),
        overdue.cast(MONEY).alias("overdue_amount"),
        "latest_payment_date",
        "due_date",
    )


def customer_months(base: DataFrame) -> DataFrame:
    """The reporting base summed by month and customer; monthly KPIs and ranks of it are those of the base."""
    amounts = ["invoice_amount", "collected_amount", "outstanding_amount", "overdue_amount"]
    return base.groupBy("reporting_month", *RANK_GROUP).agg(*[F.sum(c).alias(c) for c in amounts])


def monthly_kpis(base: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly totals, rates, distinct High-risk share, target achievement and change on the previous row.

    Distinct counts come from a first aggregation per (month, customer); the
    month-level tables are calendar-bounded, so the target join is broadcast
    and the previous-row window is small.
    """
    per_customer = base.groupBy("reporting_month", "customer_id").agg(
        F.sum("invoice_amount").alias("_rev"),
        F.sum("collected_amount").alias("_col"),
        F.sum("outstanding_amount").alias("_out"),
        F.sum("overdue_amount").alias("_ovd"),
        F.max(F.col("risk_rating") == "High").alias("_high"),
    )
    monthly = per_customer.groupBy("reporting_month").agg(
        F.count("customer_id").alias("total_customers"),
        F.sum("_rev").cast(MONEY).alias("total_revenue"),
        F.sum("_col").cast(MONEY).alias("collected_amount"),
        F.sum("_out").cast(MONEY).alias("outstanding_amount"),
        F.sum("_ovd").cast(MONEY).alias("overdue_amount"),
        F.count_if(F.coalesce(F.col("_high"), F.lit(False))).alias("_high_customers"),
    )
    target = (
        targets.withColumn("_month", F.trunc("month", "month"))
        .filter(F.col("_month").isNotNull())
        .groupBy("_month")
        .agg(F.sum("target_revenue").cast(MONEY).alias("target_revenue"))
    )
    joined = monthly.join(F.broadcast(target), monthly["reporting_month"] == target["_month"], "left")
    prev = F.lag("total_revenue").over(Window.orderBy("reporting_month"))
    return joined.select(
        "reporting_month",
        F.col("total_customers").cast("long"),
        "total_revenue",
        "collected_amount",
        "outstanding_amount",
        "overdue_amount",
        _rate(F.col("collected_amount"), F.col("total_revenue")).alias("collection_rate"),
        _rate(F.col("overdue_amount"), F.col("total_revenue")).alias("overdue_rate"),
        _rate(F.col("_high_customers").cast("decimal(20,0)"), F.col("total_customers").cast("decimal(20,0)")).alias(
            "high_risk_customer_share"
        ),
        "target_revenue",
        _rate(F.col("total_revenue"), F.col("target_revenue")).alias("target_achievement_rate"),
        _rate(F.col("total_revenue") - prev, prev).alias("month_over_month_revenue_change"),
    )


def _customer_overdue(base: DataFrame) -> DataFrame:
    return base.groupBy("customer_id").agg(
        F.sum("invoice_amount").alias("_inv"), F.sum("overdue_amount").alias("_ovd")
    )


def exceptions(base: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unpaid and overdue invoices and high-ratio customers, uncapped and numbered.

    Numbering follows severity text descending (so Medium before High), then
    customer, month, type and invoice id; it is computed in parallel.
    """

    def texts(kind: str) -> list[Column]:
        desc, action = MART_EXCEPTION_TEXT[kind]
        return [F.lit(kind).alias("exception_type"), F.lit(desc).alias("description"),
                F.lit(action).alias("suggested_action")]

    unpaid = base.filter(F.col("collected_amount") == 0).select(
        "reporting_month", "customer_id", *texts("Invoice without payment"), F.lit("Medium").alias("severity"),
        "invoice_id",
    )
    overdue = base.filter(F.col("overdue_amount") > 0).select(
        "reporting_month", "customer_id", *texts("Overdue invoice"), F.lit("High").alias("severity"), "invoice_id"
    )
    above = exceeds_share(F.col("_ovd"), F.col("_inv"), policy.overdue_threshold)
    high = _customer_overdue(base).filter(above).select(
        F.lit(policy.as_of.replace(day=1)).alias("reporting_month"),
        "customer_id",
        *texts("High overdue ratio"),
        F.lit("High").alias("severity"),
        F.lit(None).cast("string").alias("invoice_id"),
    )
    rows = unpaid.unionByName(overdue).unionByName(high)
    numbered = number_rows(
        rows,
        [
            F.col("severity").desc_nulls_last(),
            F.col("customer_id").asc_nulls_last(),
            F.col("reporting_month").asc_nulls_last(),
            F.col("exception_type").asc_nulls_last(),
            F.col("invoice_id").asc_nulls_last(),
        ],
        "exception_id",
    )
    return numbered.select(
        F.col("exception_id").cast("long"),
        "reporting_month",
        "customer_id",
        "exception_type",
        "severity",
        "description",
        "suggested_action",
    )


def latest_month(kpis: DataFrame) -> DataFrame:
    """The KPI row of the greatest month (at most one row)."""
    return kpis.filter(F.col("reporting_month").isNotNull()).orderBy(F.desc("reporting_month")).limit(1)


def dashboard_export(base: DataFrame, kpis: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer totals, ratio, status and risk label, with the latest month's KPIs."""
    totals = base.groupBy(*EXPORT_GROUP).agg(
        F.sum("invoice_amount").cast(MONEY).alias("total_invoice_amount"),
        F.sum("collected_amount").cast(MONEY).alias("collected_amount"),
        F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
        F.sum("overdue_amount").cast(MONEY).alias("overdue_amount"),
    )
    ratio = F.try_divide(
        F.col("overdue_amount").cast("double"), F.nullif(F.col("total_invoice_amount"), F.lit(0)).cast("double")
    )
    status = (
        F.when(
            exceeds_share(F.col("overdue_amount"), F.col("total_invoice_amount"), policy.overdue_threshold),
            F.lit("High Overdue"),
        )
        .when(F.col("outstanding_amount") > 0, F.lit("Outstanding"))
        .otherwise(F.lit("Ready"))
    )
    risk = F.col("risk_rating")
    category = (
        F.when(risk == "High", F.lit("High Risk")).when(risk == "Medium", F.lit("Medium Risk")).otherwise(
            F.lit("Low Risk")
        )
    )
    month_columns = [
        "reporting_month", "total_revenue", "collection_rate", "overdue_rate", "target_revenue",
        "target_achievement_rate",
    ]
    # The latest month is one row, attached to every customer as a scalar subquery.
    month = latest_month(kpis).select(F.struct(*month_columns).alias("_m")).scalar()
    return totals.select(
        *EXPORT_GROUP,
        "total_invoice_amount",
        "collected_amount",
        "outstanding_amount",
        "overdue_amount",
        ratio.alias("overdue_ratio"),
        status.alias("reporting_status"),
        category.alias("risk_category"),
        *[month.getField(c).alias(c) for c in month_columns],
    ).select(
        "reporting_month",
        *EXPORT_GROUP,
        "total_invoice_amount",
        "collected_amount",
        "outstanding_amount",
        "overdue_amount",
        "overdue_ratio",
        "reporting_status",
        "risk_category",
        "total_revenue",
        "collection_rate",
        "overdue_rate",
        "target_revenue",
        "target_achievement_rate",
    )


def rank_groups(base: DataFrame) -> DataFrame:
    """Outstanding and overdue totals per (customer, name, country, industry, risk)."""
    return base.groupBy(*RANK_GROUP).agg(
        F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
        F.sum("overdue_amount").cast(MONEY).alias("overdue_amount"),
    )


def rank_at_most(groups: DataFrame, k: int) -> DataFrame:
    """Groups whose rank by outstanding amount (1 + groups strictly larger) is at most k.

    Without a single-partition window over all groups: the k-th largest value
    comes from a top-k; groups at or above it are kept; their distinct values
    number at most k, and each value's rank is one plus the count of kept
    groups with a larger value, from a table of at most k rows.
    """
    top = groups.select("outstanding_amount").orderBy(F.desc("outstanding_amount")).limit(k)
    threshold = top.agg(F.min("outstanding_amount").alias("_threshold"))
    kept = groups.join(F.broadcast(threshold), F.col("outstanding_amount") >= F.col("_threshold"), "left_semi")
    values = kept.groupBy("outstanding_amount").agg(F.count(F.lit(1)).alias("_n"))
    ranked_values = values.select(
        F.col("outstanding_amount").alias("_value"),
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy(F.desc("outstanding_amount")).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + F.lit(1)
        )
        .cast("int")
        .alias("outstanding_rank"),
    )
    return kept.join(F.broadcast(ranked_values), kept["outstanding_amount"] == ranked_values["_value"]).filter(
        F.col("outstanding_rank") <= k
    ).drop("_value")


def outstanding_rank(base: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by total outstanding; ties share a rank and leave gaps; ranks up to k."""
    return rank_at_most(rank_groups(base), k).select(
        *RANK_GROUP, "outstanding_amount", "overdue_amount", "outstanding_rank"
    )


def operational_summary(base: DataFrame, kpis: DataFrame, cases: DataFrame, top_k: int = 10) -> DataFrame:
    """Monthly KPIs, raw case counts and two all-time figures repeated on every row.

    Both all-time figures are reduced to one value each and attached as
    scalar subqueries.
    """
    case_months = (
        cases.withColumn("_month", F.trunc("case_date", "month"))
        .groupBy("_month")
        .agg(
            F.count_if(F.col("case_status").isin("Open", "In Review")).cast("long").alias("open_cases"),
            F.count_if(F.col("case_status") == "Closed").cast("long").alias("closed_cases"),
            F.sum("case_amount").cast(MONEY).alias("case_amount"),
        )
    )
    groups = rank_groups(base)
    exposure = groups.agg(
        F.coalesce(F.sum(F.when(F.col("risk_rating") == "High", F.col("overdue_amount"))), _zero())
        .cast(MONEY)
        .alias("high_risk_overdue_exposure")
    )
    top = rank_at_most(groups, top_k).agg(F.count(F.lit(1)).cast("long").alias("top_10_outstanding_customers"))
    months = kpis.join(F.broadcast(case_months), kpis["reporting_month"] == case_months["_month"], "left")
    return months.select(
        "*",
        exposure.scalar().alias("high_risk_overdue_exposure"),
        top.scalar().alias("top_10_outstanding_customers"),
    ).select(
        "reporting_month",
        "total_revenue",
        "collected_amount",
        "outstanding_amount",
        "overdue_amount",
        "collection_rate",
        "overdue_rate",
        "open_cases",
        "closed_cases",
        "case_amount",
        "high_risk_overdue_exposure",
        "top_10_outstanding_customers",
    )
