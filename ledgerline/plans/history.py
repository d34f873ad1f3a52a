"""The receivables position of many past days from one pass over the extracts.

A row exists from the day it reached the extract.  So which copy of a repeated
id counts can change over time, whenever a copy that is stored earlier arrives
later.  Each id is reduced to one row per reporting day on which such a copy
arrived, invoices and payments become dated changes, and the position of every
day is the running total of what changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, missing_to_null
from ledgerline.operators import first_per_key, semi_join_null_safe
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.extracts import ORD, typed

_FIGURES = ["invoices", "open_invoices", "invoiced_amount", "collected_amount", "outstanding_amount"]
_OVERDUE = ["overdue_invoices", "overdue_amount"]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def _days_before(days: Sequence[dt.date], passed) -> Column:
    """How many of the reporting days have passed by the condition ``passed(day)``."""
    return sum((passed(day).cast("int") for day in days), F.lit(0))


def _seen_on(days: Sequence[dt.date]) -> Column:
    """Place of the first reporting day on or before whose end (UTC) the row was extracted."""

    def later(day: dt.date) -> Column:
        end = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        return F.unix_micros("extracted_at") >= int(end.timestamp()) * 1_000_000

    return _days_before(days, later)


def first_copies_over_time(rows: DataFrame, key: str, days: Sequence[dt.date]) -> DataFrame:
    """The row that counts for each id, ``since`` one reporting day and ``until`` another.

    Days are given by their place in ``days``.  Rows that came after the last
    day are left out.  Ids with a very large number of copies are first reduced
    to one row per day.
    """
    dated = rows.withColumn(key, missing_to_null(key)).withColumn("since", _seen_on(days)).filter(F.col("since") < len(days))
    daily = first_per_key(dated, [key, "since"], ORD)
    by_day = Window.partitionBy(key).orderBy("since")
    earlier = F.min(ORD).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    counting = daily.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull() | (F.col(ORD) < F.col("_earlier")))
    return counting.drop("_earlier").withColumn("until", F.lead("since", 1, len(days)).over(by_day))


def positions(
    invoices: DataFrame,
    payments: DataFrame,
    customer_keys: DataFrame,
    days: Sequence[dt.date],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row of receivables figures for each of ``days``, as a run on that day would have reported them."""
    days = sorted(set(days))
    versions = typed(first_copies_over_time(invoices, "invoice_id", days), "invoices")
    keys = customer_keys.withColumn("known", F.lit(True)).withColumnRenamed("customer_id", "_customer")
    valid = (
        (F.col("invoice_amount") >= 0)
        & (F.col("due_date") >= F.col("invoice_date"))
        & F.col("status").isin(*policy.invoice_statuses)
        & F.col("known")
    )
    versions = versions.join(keys, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
    # An invalid copy takes the place of a valid one, so it is kept as a version without amount.
    version = F.struct(F.when(valid, F.col("invoice_amount")).alias("amount"), "due_date").alias("version")
    versions = versions.select("invoice_id", F.col("since").alias("day"), version, F.lit(None).cast(MONEY).alias("paid"))

    copies = typed(first_copies_over_time(payments, "payment_id", days), "payments")
    copies = copies.filter((F.col("payment_amount") >= 0) & F.col("payment_date").isNotNull() & F.col("invoice_id").isNotNull())
    amount = F.col("payment_amount")
    change = F.inline(F.array(F.struct(F.col("since").alias("day"), amount.alias("paid")), F.struct(F.col("until").alias("day"), (-amount).alias("paid"))))
    paid = copies.select("invoice_id", change).filter(F.col("day") < len(days))
    paid = paid.select("invoice_id", "day", F.lit(None).cast(versions.schema["version"].dataType).alias("version"), "paid")

    changes = versions.union(paid).groupBy("invoice_id", "day").agg(F.max("version").alias("version"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("invoice_id").orderBy("day")
    spans = changes.select(
        F.col("day").alias("since"),
        F.lead("day", 1, len(days)).over(so_far).alias("until"),
        F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("collected_amount"),
    ).filter("version.amount IS NOT NULL")
    spans = spans.select("*", F.col("version.amount").alias("invoiced_amount"), F.greatest(F.col("version.amount") - F.col("collected_amount"), F.lit(0)).alias("outstanding_amount"))
    is_open = F.col("outstanding_amount") > 0
    due = F.greatest("since", _days_before(days, lambda day: F.lit(day) <= F.col("version.due_date")))
    spans = spans.select("*", F.lit(1).alias("invoices"), is_open.cast("int").alias("open_invoices"), due.alias("due"))

    def entry(day: str, sign: int, names: list[str]) -> Column:
        amounts = {n: F.lit(0) for n in _FIGURES + _OVERDUE} | {n: F.col(n) * sign for n in names}
        return F.struct(F.col(day).alias("day"), *[c.cast("decimal(38,2)").alias(n) for n, c in amounts.items()])

    overdue = spans.withColumn("overdue_invoices", F.lit(1)).withColumn("overdue_amount", F.col("outstanding_amount"))
    entries = spans.select(F.inline(F.array(entry("since", 1, _FIGURES), entry("until", -1, _FIGURES)))).union(
        overdue.filter(is_open & (F.col("due") < F.col("until"))).select(F.inline(F.array(entry("due", 1, _OVERDUE), entry("until", -1, _OVERDUE))))
    )
    calendar = invoices.sparkSession.createDataFrame(list(enumerate(days)), "day int, as_of date")
    totals = calendar.join(entries.groupBy("day").agg(*[F.sum(n).alias(n) for n in _FIGURES + _OVERDUE]), "day", "left")
    # One row per reporting day is all that is left here.
    until_then = Window.orderBy("day")
    running = {n: F.coalesce(F.sum(n).over(until_then), F.lit(0)) for n in _FIGURES + _OVERDUE}
    counts = [running[n].cast("bigint").alias(n) for n in ("invoices", "open_invoices", "overdue_invoices")]
    amounts = [running[n].cast(MONEY).alias(n) for n in ("invoiced_amount", "collected_amount", "outstanding_amount", "overdue_amount")]
    return totals.select("as_of", *counts, *amounts)
