"""Receivables by country, industry and risk, and the history of invoices.

Invoices are summed per customer before the customer's attributes are looked
up, so that a customer with very many invoices is no hot key in a join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, month_label
from ledgerline.sources.sinks import materialize

VERSIONED_COLUMNS = ["customer_id", "invoice_date", "due_date", "invoice_amount", "currency", "status"]


def _total(amount: str | Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def _fraction(part: str, whole: str | Column) -> Column:
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.col(part).cast("double"), whole.cast("double"))


def _with_customer(rows: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Rows with columns of their customer; a missing id matches a missing one."""
    attributes = customers.select(F.col("customer_id").alias("_cid"), *columns)
    return rows.join(attributes, F.col("customer_id").eqNullSafe(F.col("_cid")), "left").drop("_cid")


def receivables_cube(status: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly receivables for each choice of country, industry and risk rating, or all of them."""
    per_customer = status.groupBy("reporting_month", "customer_id").agg(
        F.sum("invoice_amount").alias("revenue"),
        F.sum("collected_amount").alias("collected"),
        F.sum("outstanding_amount").alias("outstanding"),
        F.sum(F.when(F.col("is_overdue"), F.col("outstanding_amount"))).alias("overdue"),
        F.sum("days_to_payment").alias("days"),
        F.count("days_to_payment").alias("paid"),
    )
    rows = _with_customer(per_customer, customers, "country", "industry", "risk_rating", "active_flag")
    choices = ("country", "industry", "risk_rating")
    sets = [["reporting_month", *chosen] for n in range(len(choices) + 1) for chosen in combinations(choices, n)]
    return rows.groupingSets([[F.col(c) for c in s] for s in sets], "reporting_month", *choices).agg(
        (F.grouping("country") == 1).alias("all_countries"),
        (F.grouping("industry") == 1).alias("all_industries"),
        (F.grouping("risk_rating") == 1).alias("all_risk_ratings"),
        F.count("customer_id").alias("total_customers"),
        F.count(F.when(F.col("active_flag") == "Y", F.col("customer_id"))).alias("active_customers"),
        _total("revenue").alias("total_revenue"),
        _total("collected").alias("collected_amount"),
        _total("outstanding").alias("outstanding_amount"),
        _total("overdue").alias("overdue_amount"),
        F.try_divide(F.sum("days").cast("double"), F.sum("paid").cast("double")).alias("avg_days_to_payment"),
    )


def country_target_attainment(status: DataFrame, customers: DataFrame, targets: DataFrame) -> DataFrame:
    """Revenue, collection and High-risk customers of each month and country against its targets."""
    per_customer = status.groupBy("reporting_month", "customer_id").agg(
        F.sum("invoice_amount").alias("revenue"), F.sum("collected_amount").alias("collected")
    )
    reached = _with_customer(per_customer, customers, "country", "risk_rating").groupBy("reporting_month", "country").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("collected").alias("collected"),
        F.count("customer_id").alias("customers"),
        F.count(F.when(F.col("risk_rating") == "High", F.col("customer_id"))).alias("high_risk"),
    )
    rate = F.nanvl("target_collection_rate", F.lit(None).cast("double"))
    aims = targets.filter("month IS NOT NULL").groupBy(month_label("month").alias("reporting_month"), "country").agg(
        F.sum("target_revenue").cast(MONEY).alias("target_revenue"), F.avg(rate).alias("target_collection_rate")
    )
    # Each side has one row per month and country, so adding them up is a null-safe full join.
    both = reached.unionByName(aims, allowMissingColumns=True).groupBy("reporting_month", "country").agg(
        _total("revenue").alias("total_revenue"),
        F.max("target_revenue").alias("target_revenue"),
        _total("collected").alias("collected_amount"),
        F.max("target_collection_rate").alias("target_collection_rate"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("total_customers"),
        F.coalesce(F.sum("high_risk"), F.lit(0)).alias("high_risk_customers"),
    )
    return both.select(
        "reporting_month",
        "country",
        "total_revenue",
        "target_revenue",
        _fraction("total_revenue", "target_revenue").alias("revenue_attainment"),
        "collected_amount",
        _fraction("collected_amount", "total_revenue").alias("collection_rate"),
        "target_collection_rate",
        "total_customers",
        "high_risk_customers",
        _fraction("high_risk_customers", "total_customers").alias("high_risk_customer_share"),
    )


def collection_effectiveness(invoices: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Collected amount against opening and newly invoiced receivables, per month and country.

    An invoice's balance changes only with its issue and its payments, which are
    summed by month first.  These changes are summed per month and country, and
    then over time, so no month reads the invoices before it again.  The order of
    an invoice's changes within a month makes no difference to their sum.
    """
    zero, nobody = F.lit(0).cast(MONEY), F.lit(None).cast("struct<customer_id:string>")
    issued = invoices.select(
        "invoice_id", month_label("invoice_date").alias("month"), F.col("invoice_amount").alias("invoiced"), zero.alias("paid"), F.struct("customer_id").alias("owner")
    )
    monthly_payments = payments.filter("invoice_id IS NOT NULL").groupBy("invoice_id", month_label("payment_date").alias("month"))
    paid = monthly_payments.agg(F.sum("payment_amount").alias("paid")).select("invoice_id", "month", zero.alias("invoiced"), "paid", nobody.alias("owner"))
    invoice = Window.partitionBy("invoice_id")
    so_far = invoice.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    events = issued.union(paid).withColumns({
        "open": F.sum(F.col("invoiced") - F.col("paid")).over(so_far),
        "known": F.max(F.col("owner").isNotNull()).over(so_far),
        "issued": F.col("owner").isNotNull(),
        "owner": F.max("owner").over(invoice),
    })
    before = F.when(F.col("issued"), F.lit(0)).otherwise(F.greatest(F.col("open") + F.col("paid"), F.lit(0)))
    change = F.when(F.col("known"), F.greatest("open", F.lit(0)) - before).otherwise(F.lit(0))
    per_customer = events.withColumn("change", change).groupBy("month", F.col("owner.customer_id").alias("customer_id")).agg(
        F.sum("change").alias("change"), F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid"), F.max("issued").alias("issued")
    )
    by_country = _with_customer(per_customer, customers, "country").groupBy("month", "country").agg(
        F.sum("change").alias("change"), F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid"), F.max("issued").alias("issued")
    )
    # A row per month and country: stored, so that listing them does not clean the invoices again.
    by_country = materialize(by_country, "country-changes")
    issued_in = by_country.filter("issued")
    months = issued_in.select("month").distinct().agg(F.collect_list("month").alias("months"))
    countries = issued_in.select("country").distinct()
    listed = countries.select(F.explode(months.scalar()).alias("month"), "country", F.lit(True).alias("listed"))
    monthly = by_country.drop("issued").unionByName(listed, allowMissingColumns=True).groupBy("month", "country").agg(
        _total("change").alias("change"), _total("invoiced").alias("invoiced_amount"), _total("paid").alias("collected_amount"), F.max("listed").alias("listed")
    )
    before = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opened = monthly.withColumn("opening_receivables", F.coalesce(F.sum("change").over(before), F.lit(0)).cast(MONEY)).filter("listed")
    return opened.select(
        F.col("month").alias("reporting_month"),
        "country",
        "opening_receivables",
        "invoiced_amount",
        "collected_amount",
        _fraction("collected_amount", F.col("opening_receivables") + F.col("invoiced_amount")).alias("effectiveness_index"),
    )


def invoice_versions(invoices: DataFrame, known: Column, position: str) -> DataFrame:
    """Each version of an invoice, with the period in which it was current.

    A row that repeats the one before it starts no version.  ``known`` tells
    which rows have an id, and ``position`` is the stored order, for rows
    extracted at the same time.
    """
    history = Window.partitionBy("invoice_id").orderBy("extracted_at", position)
    values = F.struct(*VERSIONED_COLUMNS)
    rows = invoices.filter(known).withColumn("_before", F.lag(values).over(history))
    changed = rows.filter(~F.col("_before").eqNullSafe(values))
    until = F.lead("extracted_at").over(history)
    return changed.select(
        "invoice_id",
        F.row_number().over(history).alias("version"),
        *VERSIONED_COLUMNS,
        F.col("extracted_at").alias("valid_from"),
        until.alias("valid_to"),
        F.lead(F.lit(True)).over(history).isNull().alias("is_current"),
    )
