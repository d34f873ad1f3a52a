"""How long invoices take to be paid, and the cash that open ones are likely to bring.

Invoices that are still open count as long as they have been open: the share
that is unpaid after some days is the product, over all days until then, of the
share of invoices that were still open and stayed so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY
from ledgerline.plans import cleaning


def invoice_durations(invoices_clean: DataFrame, payments_clean: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices by ``risk_rating``, ``is_paid`` and ``duration`` in days, with their number and open balance.

    Payments and invoices after ``as_of`` are left out, as are invoices of 0.
    """
    until = F.lit(as_of)
    totals = cleaning.payment_totals(payments_clean.filter(F.col("payment_date") <= until))
    status = cleaning.reconcile(invoices_clean.filter((F.col("invoice_date") <= until) & (F.col("invoice_amount") > 0)), totals, as_of)
    days = F.when(F.col("is_paid"), F.greatest("days_to_payment", F.lit(0))).otherwise(F.datediff(until, "invoice_date"))
    figures = [F.count("*").alias("n"), F.sum("outstanding_amount").alias("outstanding")]
    # Summed per customer first, so that one with very many invoices is no hot key in the join.
    sums = status.groupBy("customer_id", "is_paid", days.alias("duration")).agg(*figures)
    rated = customers.select(F.col("customer_id").alias("_cid"), "risk_rating")
    joined = sums.join(rated, F.col("customer_id").eqNullSafe(F.col("_cid")), "left")
    return joined.groupBy("risk_rating", "is_paid", "duration").agg(F.sum("n").alias("n"), F.sum("outstanding").alias("outstanding"))


def payment_time_curves(durations: DataFrame) -> DataFrame:
    """Per risk rating, the share of invoices that are still open after each day on which some were paid."""
    paid = F.coalesce(F.sum(F.when(F.col("is_paid"), F.col("n"))), F.lit(0)).alias("paid")
    daily = durations.groupBy("risk_rating", F.col("duration").alias("day")).agg(F.sum("n").alias("n"), paid)
    rating = Window.partitionBy("risk_rating")
    at_risk = F.sum("n").over(rating.orderBy(F.desc("day")))
    steps = daily.withColumn("at_risk", at_risk).filter("paid > 0")
    stay = F.product(1 - F.col("paid") / F.col("at_risk")).over(rating.orderBy("day"))
    return steps.select("risk_rating", "day", "at_risk", "paid", stay.alias("open_share"))


def cash_forecast(durations: DataFrame, as_of: dt.date, weeks: int = 13) -> DataFrame:
    """The cash that open invoices are expected to bring in each of the coming weeks, per risk rating.

    An invoice is expected to be paid as others of its rating were that had been
    open for as long.
    """
    still_open = durations.filter(~F.col("is_paid")).select("risk_rating", F.col("duration").alias("age"), "outstanding")
    furthest = still_open.agg(F.coalesce(F.max("age"), F.lit(0)) + 7 * weeks + 1).scalar()
    # The curve as one row per day, so that ages find their share by equality.
    start = still_open.select("risk_rating").distinct().select("risk_rating", F.lit(0).alias("day"), F.lit(1.0).alias("share"))
    steps = start.union(payment_time_curves(durations).select("risk_rating", "day", "open_share"))
    steps = steps.groupBy("risk_rating", "day").agg(F.min("share").alias("share"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("risk_rating").orderBy("day")), furthest)
    steps = steps.withColumn("until", until).filter("until > day")
    curve = steps.select("risk_rating", "share", F.explode(F.expr("sequence(day, until - 1)")).alias("day"))

    def share_at(days, name: str) -> tuple[DataFrame, object]:
        named = curve.select(F.col("risk_rating").alias(f"_{name}"), F.col("day").alias(f"_{name}_day"), F.col("share").alias(name))
        return named, F.col("risk_rating").eqNullSafe(F.col(f"_{name}")) & (days == F.col(f"_{name}_day"))

    rows = still_open.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    for name, days in (("now", F.col("age")), ("before", F.col("age") + 7 * (F.col("week") - 1)), ("after", F.col("age") + 7 * F.col("week"))):
        rows = rows.join(*share_at(days, name))
    chance = F.coalesce(F.try_divide(F.col("before") - F.col("after"), F.col("now")), F.lit(0.0))
    return rows.groupBy("risk_rating", "week").agg(
        F.date_add(F.lit(as_of), 7 * (F.col("week") - 1) + 1).alias("week_start"),
        F.sum("outstanding").cast(MONEY).alias("open_amount"),
        F.sum(F.col("outstanding").cast("double") * chance).alias("expected_amount"),
    )
