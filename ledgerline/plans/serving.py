"""BI export and the data queries behind the reporting dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY
from ledgerline.plans.kpis import CUSTOMER_REPORT_COLUMNS, MONTHLY_SUMMARY_COLUMNS

BI_EXPORT_COLUMNS = [
    "reporting_month",
    *CUSTOMER_REPORT_COLUMNS,
    "risk_category",
    "overdue_category",
    "collection_status",
    "total_revenue",
    "collection_rate",
    "overdue_rate",
    "target_revenue",
    "target_achievement_rate",
    "mom_revenue_change",
    "dashboard_refresh_note",
]

REFRESH_NOTE = "Refreshed from the monthly receivables run; figures are as of the latest reporting month."

# Right-closed bins of the rounded overdue ratio: (lower, upper, label).
OVERDUE_BINS = [
    (-0.01, 0.0, "No Overdue"),
    (0.0, 0.1, "Low Overdue"),
    (0.1, 0.3, "Watchlist"),
    (0.3, 1.0, "High Overdue"),
]

MONTHLY_SERIES_METRICS = [
    "total_revenue",
    "collected_amount",
    "collection_rate",
    "overdue_rate",
    "target_achievement_rate",
    "open_cases",
    "target_revenue",
]


def period_snapshot(summary: DataFrame, month: str | None = None) -> DataFrame:
    """The monthly summary row of ``month`` (yyyy-MM), by default the latest month present."""
    if month is not None:
        return summary.filter(F.col("reporting_month") == month).select(*MONTHLY_SUMMARY_COLUMNS)
    dated = summary.filter(F.col("reporting_month").isNotNull())
    return dated.orderBy(F.desc("reporting_month")).limit(1).select(*MONTHLY_SUMMARY_COLUMNS)


def category_columns() -> list[Column]:
    """Risk category, overdue category and collection status of a published customer row."""
    risk = F.col("risk_rating")
    ratio = F.col("overdue_ratio")
    overdue = None
    for lo, hi, label in OVERDUE_BINS:
        cond = (ratio > lo) & (ratio <= hi)
        overdue = F.when(cond, F.lit(label)) if overdue is None else overdue.when(cond, F.lit(label))
    return [
        F.when(risk.isin("Low", "Medium", "High"), F.concat(risk, F.lit(" Risk"))).alias("risk_category"),
        overdue.alias("overdue_category"),
        F.when(F.col("outstanding_amount") > 0, F.lit("Outstanding")).otherwise(F.lit("Collected")).alias(
            "collection_status"
        ),
    ]


def customer_categories(customers: DataFrame) -> DataFrame:
    """Risk category, overdue category and collection status of each published customer."""
    return customers.select("customer_id", *category_columns())


def bi_export(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One flat row per customer with categories and the snapshot month's KPIs.

    The snapshot is at most one row; it is attached to every customer row as
    a scalar subquery (all NULL when there is no month).
    """
    month_columns = [
        "reporting_month",
        "total_revenue",
        "collection_rate",
        "overdue_rate",
        "target_revenue",
        "target_achievement_rate",
        "mom_revenue_change",
    ]
    month = snapshot.select(F.struct(*month_columns).alias("_m")).scalar()
    return customers.select(
        "*",
        *category_columns(),
        *[month.getField(c).alias(c) for c in month_columns],
        F.lit(REFRESH_NOTE).alias("dashboard_refresh_note"),
    ).select(*BI_EXPORT_COLUMNS)


def filter_domains(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct values offered as dashboard filters, as (dimension, value) rows."""
    months = summary.select(F.lit("month").alias("dimension"), F.col("reporting_month").alias("value"))
    attrs = customers.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                    for d in ["country", "industry", "risk_rating"]
                ]
            )
        )
    )
    return months.unionByName(attrs).filter(F.col("value").isNotNull()).distinct()


def customer_drilldown(
    customers: DataFrame,
    countries: Sequence[str] | None = None,
    industries: Sequence[str] | None = None,
    risk_ratings: Sequence[str] | None = None,
) -> DataFrame:
    """Customers whose country, industry and risk rating are each in their list.

    ``None`` selects every offered value (every non-NULL value); an empty list
    selects nothing; NULL never matches.
    """

    def member(c: str, values: Sequence[str] | None):
        if values is None:
            return F.col(c).isNotNull()
        if len(values) == 0:
            return F.lit(False)
        return F.coalesce(F.col(c).isin(*values), F.lit(False))

    cond = member("country", countries) & member("industry", industries) & member("risk_rating", risk_ratings)
    return customers.filter(cond).select(*CUSTOMER_REPORT_COLUMNS)


def top_outstanding_customers(drilldown: DataFrame, k: int = 15) -> DataFrame:
    """The k largest outstanding balances (ties by customer id), ranked 1..k.

    A top-k keeps only k rows per task; the final ranking window runs over
    those k rows.
    """
    top = drilldown.orderBy(F.desc("outstanding_amount"), F.asc_nulls_last("customer_id")).limit(k)
    w = Window.orderBy(F.desc("outstanding_amount"), F.asc_nulls_last("customer_id"))
    return top.select(
        "customer_id",
        "customer_name",
        "outstanding_amount",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def executive_overview(snapshot: DataFrame, drilldown: DataFrame) -> DataFrame:
    """Headline figures of the snapshot month plus all-time High-risk overdue in the filter."""
    exposure = drilldown.agg(
        F.coalesce(
            F.sum(F.when(F.col("risk_rating") == "High", F.col("overdue_amount"))),
            F.lit(0).cast(MONEY),
        )
        .cast(MONEY)
        .alias("high_risk_overdue")
    )
    return snapshot.select(
        "reporting_month",
        "total_revenue",
        "collection_rate",
        "outstanding_amount",
        "overdue_amount",
        "active_customers",
        exposure.scalar().alias("high_risk_overdue"),
    )


def exception_counts(log: DataFrame, top_types: int = 10) -> DataFrame:
    """Exception counts by severity, and the most frequent exception types."""
    by_severity = log.groupBy("severity").agg(F.count(F.lit(1)).alias("exception_count"))
    by_type = (
        log.groupBy("exception_type")
        .agg(F.count(F.lit(1)).alias("exception_count"))
        .orderBy(F.desc("exception_count"), F.asc_nulls_last("exception_type"))
        .limit(top_types)
    )
    return by_severity.select(
        F.lit("severity").alias("dimension"), F.col("severity").alias("value"), "exception_count"
    ).unionByName(
        by_type.select(
            F.lit("exception_type").alias("dimension"), F.col("exception_type").alias("value"), "exception_count"
        )
    )


def report_series(summary: DataFrame, quality: DataFrame) -> DataFrame:
    """Long-format series for dashboard charts: monthly KPIs and failed records per check."""
    monthly = summary.select(
        F.lit("monthly").alias("series"),
        F.col("reporting_month").alias("label"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in MONTHLY_SERIES_METRICS
                ]
            )
        ),
    )
    checks = quality.select(
        F.lit("quality").alias("series"),
        F.concat_ws("|", F.col("check_name"), F.col("table_name")).alias("label"),
        F.lit("failed_records").alias("metric"),
        F.col("failed_records").cast("double").alias("value"),
    )
    return monthly.unionByName(checks)
