"""Distinct customers of any period, estimated from one small stored summary per invoice day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_label

#: Summaries have at most 2 to this power registers of one byte; the standard error is below 1%.
SKETCH_SIZE = 14


def month_ranges(months: Sequence[str]) -> list[tuple[str, str]]:
    """All ranges of consecutive ``yyyy-MM`` months, single ones included."""
    return [(first, last) for i, first in enumerate(months) for last in months[i:]]


def daily_sketches(status: DataFrame) -> DataFrame:
    """One summary of the customers invoiced on each day; missing ids do not count."""
    per_day = status.filter("customer_id IS NOT NULL").groupBy("invoice_date")
    return per_day.agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def customers_by_period(sketches: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """The estimated number of distinct customers for each period of whole months."""
    asked = sketches.sparkSession.createDataFrame(list(periods), "first_month string, last_month string")
    monthly = sketches.groupBy(month_label("invoice_date").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    # Both sides are short: one row per month, and one per period.
    inside = F.col("month").between(F.col("first_month"), F.col("last_month"))
    merged = asked.join(F.broadcast(monthly), inside, "left").groupBy("first_month", "last_month")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return merged.agg(F.when(F.count("customers") > 0, estimate).otherwise(0).cast("bigint").alias("customers_est"))
