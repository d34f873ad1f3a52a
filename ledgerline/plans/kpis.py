"""Monthly and per-customer receivables KPIs.

Aggregations run in two levels where a distinct count is needed: first per
(month, customer), carrying sums and counts, then per month.  Both levels are
hash aggregates with map-side partial aggregation, so a customer holding a
large share of invoices is reduced before the shuffle, and no ``Expand`` is
needed for two distinct counts.  Month-level tables have one row per calendar
month present, so they are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, exceeds_share, month_label, ratio, round_half_even
from ledgerline.policy import DEFAULT_POLICY, Policy

MONTHLY_SUMMARY_COLUMNS = [
    "reporting_month",
    "total_customers",
    "active_customers",
    "total_revenue",
    "collected_amount",
    "outstanding_amount",
    "overdue_amount",
    "collection_rate",
    "overdue_rate",
    "open_cases",
    "closed_cases",
    "case_amount",
    "avg_days_to_payment",
    "high_risk_customer_share",
    "target_revenue",
    "target_achievement_rate",
    "mom_revenue_change",
]

CUSTOMER_REPORT_COLUMNS = [
    "customer_id",
    "customer_name",
    "country",
    "industry",
    "company_size",
    "risk_rating",
    "account_manager",
    "total_invoice_amount",
    "collected_amount",
    "outstanding_amount",
    "overdue_amount",
    "overdue_ratio",
    "avg_days_to_payment",
    "contract_value",
    "active_contracts",
    "open_cases",
    "reporting_status",
    "exception_flag",
]



def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _overdue_part() -> F.Column:
    return F.when(F.col("is_overdue"), F.col("outstanding_amount")).otherwise(_zero())


def _with_customer_attributes(status: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Invoice status rows with the customer's clean flag and risk rating (NULL matches NULL)."""
    attrs = customers_clean.select(
        F.col("customer_id").alias("_cid"), F.col("active_flag"), F.col("risk_rating")
    )
    return status.join(attrs, status["customer_id"].eqNullSafe(attrs["_cid"]), "left").drop("_cid")


def _customer_months(status: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Invoices per month and customer, with the customer's flag and risk rating, and a row of sums for each month.

    The row of sums has no customer and counts no invoices.
    """
    # Each invoice counts once for its customer and once for its month.  Amounts are needed by month
    # only, so they are summed before the shuffle instead of travelling with every customer.
    rows = status.withColumn("_month_row", F.explode(F.array(F.lit(False), F.lit(True))))
    month_row = F.col("_month_row")

    def month_sum(c: F.Column) -> F.Column:
        return F.sum(F.when(month_row, c))

    # Customers are looked up after their invoices are counted, so one with very many is no hot key.
    customer = F.when(~month_row, F.col("customer_id")).alias("customer_id")
    per_customer = rows.groupBy("reporting_month", "_month_row", customer).agg(
        month_sum(F.col("invoice_amount")).alias("_revenue"),
        month_sum(F.col("collected_amount")).alias("_collected"),
        month_sum(F.col("outstanding_amount")).alias("_outstanding"),
        month_sum(_overdue_part()).alias("_overdue"),
        month_sum(F.col("days_to_payment")).alias("_days_sum"),
        F.count(F.when(month_row, F.col("days_to_payment"))).alias("_days_n"),
        F.count_if(~month_row).alias("_invoices"),
    )
    return _with_customer_attributes(per_customer, customers_clean)


def monthly_receivables(status: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Per invoice month: customers, active customers, amounts, mean days and High-risk invoices."""
    per_customer = _customer_months(status, customers_clean)
    cust = F.col("customer_id")
    return per_customer.groupBy("reporting_month").agg(
        F.count(cust).alias("total_customers"),
        F.count_if(cust.isNotNull() & (F.col("active_flag") == "Y")).alias("active_customers"),
        F.sum("_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("_collected").cast(MONEY).alias("collected_amount"),
        F.sum("_outstanding").cast(MONEY).alias("outstanding_amount"),
        F.coalesce(F.sum("_overdue"), _zero()).cast(MONEY).alias("overdue_amount"),
        F.try_divide(F.sum("_days_sum").cast("double"), F.sum("_days_n").cast("double")).alias(
            "avg_days_to_payment"
        ),
        F.coalesce(F.sum(F.when(F.col("risk_rating") == "High", F.col("_invoices"))), F.lit(0)).cast("long").alias("high_risk_invoices"),
    )


#: Figures of a month that changes can be added to, and taken from.
_SUMS = {
    "total_revenue": "_revenue",
    "collected_amount": "_collected",
    "outstanding_amount": "_outstanding",
    "overdue_amount": "_overdue",
    "days_to_payment": "_days_sum",
    "paid_invoices": "_days_n",
}


def month_sums(status: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Sums per invoice month that add up over parts of the invoice table."""
    risky = F.when(F.col("risk_rating") == "High", F.col("_invoices"))
    sums = {name: F.sum(c) for name, c in _SUMS.items()} | {"high_risk_invoices": F.sum(risky)}
    rows = _customer_months(status, customers_clean).groupBy("reporting_month")
    return rows.agg(*[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(name) for name, c in sums.items()])


def month_customers(pairs: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Customers and active customers per month, from distinct pairs of month and customer."""
    rows = _with_customer_attributes(pairs.filter("customer_id IS NOT NULL"), customers_clean).groupBy("reporting_month")
    counts = {"total_customers": F.count("*"), "active_customers": F.count_if(F.col("active_flag") == "Y")}
    return rows.agg(*[c.cast("decimal(38,2)").alias(name) for name, c in counts.items()])


def receivables_of(sums: DataFrame) -> DataFrame:
    """The monthly receivables table from the months' sums and customers."""
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_customers", "active_customers")]
    amounts = [F.col(c).cast(MONEY).alias(c) for c in ("total_revenue", "collected_amount", "outstanding_amount", "overdue_amount")]
    days = F.try_divide(F.col("days_to_payment").cast("double"), F.col("paid_invoices").cast("double")).alias("avg_days_to_payment")
    return sums.select("reporting_month", *counts, *amounts, days, F.col("high_risk_invoices").cast("bigint").alias("high_risk_invoices"))


def approx_monthly_customers(status: DataFrame, customers_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct and distinct active customers per invoice month.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side and keep
    a fixed-size state per month however many invoices arrive; ``rsd`` is the
    relative standard deviation of the estimate.  Invoices are reduced to
    months and customers before customers are looked up.
    """
    rows = _with_customer_attributes(status.select("reporting_month", "customer_id").distinct(), customers_clean)
    cust = F.col("customer_id")
    return rows.groupBy("reporting_month").agg(
        F.approx_count_distinct(cust, rsd).cast("long").alias("total_customers_est"),
        F.approx_count_distinct(F.when(F.col("active_flag") == "Y", cust), rsd)
        .cast("long")
        .alias("active_customers_est"),
    )


def monthly_cases(cases_clean: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per case month: open, closed and total amount of clean cases."""
    status = F.col("case_status")
    return (
        cases_clean.withColumn("reporting_month", month_label("case_date"))
        .groupBy("reporting_month")
        .agg(
            F.count_if(status.isin(*policy.open_case_statuses)).cast("long").alias("open_cases"),
            F.count_if(status == "Closed").cast("long").alias("closed_cases"),
            F.coalesce(F.sum("case_amount"), _zero()).cast(MONEY).alias("case_amount"),
        )
    )


def monthly_target_totals(targets: DataFrame) -> DataFrame:
    """Per month: total target revenue over all countries and product lines.

    ``targets`` is the typed targets extract (month as a date, revenue as
    money); rows without a valid month are left out, repeated and negative
    rows count.
    """
    return (
        targets.filter(F.col("month").isNotNull())
        .withColumn("reporting_month", month_label("month"))
        .groupBy("reporting_month")
        .agg(F.coalesce(F.sum("target_revenue"), _zero()).cast(MONEY).alias("target_revenue"))
    )


def _mom_change(revenue: F.Column, previous: F.Column) -> F.Column:
    change = round_half_even(ratio(revenue, previous) - F.lit(1.0), 4)
    return F.when(previous.isNull(), F.lit(0.0)).otherwise(change)


def period_change(monthly: DataFrame) -> DataFrame:
    """Revenue change of each month against the previous month present.

    ``monthly`` has one row per month (a calendar-bounded table), so the
    unpartitioned window is small.
    """
    w = Window.orderBy("reporting_month")
    prev = F.lag("total_revenue").over(w)
    return monthly.select(
        "reporting_month",
        "total_revenue",
        _mom_change(F.col("total_revenue"), prev).alias("mom_revenue_change"),
    )


def monthly_summary(
    receivables: DataFrame, cases_by_month: DataFrame, targets_by_month: DataFrame
) -> DataFrame:
    """The monthly KPI table: one row per month with invoices."""
    joined = receivables.join(F.broadcast(cases_by_month), "reporting_month", "left").join(
        F.broadcast(targets_by_month), "reporting_month", "left"
    )
    w = Window.orderBy("reporting_month")
    return joined.select(
        "reporting_month",
        F.col("total_customers").cast("long").alias("total_customers"),
        F.col("active_customers").cast("long").alias("active_customers"),
        "total_revenue",
        "collected_amount",
        "outstanding_amount",
        "overdue_amount",
        ratio(F.col("collected_amount"), F.col("total_revenue")).alias("collection_rate"),
        ratio(F.col("overdue_amount"), F.col("total_revenue")).alias("overdue_rate"),
        F.coalesce(F.col("open_cases"), F.lit(0)).cast("long").alias("open_cases"),
        F.coalesce(F.col("closed_cases"), F.lit(0)).cast("long").alias("closed_cases"),
        F.coalesce(F.col("case_amount"), _zero()).cast(MONEY).alias("case_amount"),
        F.coalesce(round_half_even(F.col("avg_days_to_payment"), 1), F.lit(0.0)).alias("avg_days_to_payment"),
        ratio(F.col("high_risk_invoices"), F.col("total_customers")).alias("high_risk_customer_share"),
        F.col("target_revenue").cast(MONEY).alias("target_revenue"),
        ratio(F.col("total_revenue"), F.col("target_revenue")).alias("target_achievement_rate"),
        _mom_change(F.col("total_revenue"), F.lag("total_revenue").over(w)).alias("mom_revenue_change"),
    )


def payment_method_mix(payments_clean: DataFrame) -> DataFrame:
    """Collected amount and number of clean payments per payment month and method, as stored."""
    return payments_clean.groupBy(month_label("payment_date").alias("payment_month"), "payment_method").agg(
        F.coalesce(F.sum("payment_amount"), _zero()).cast(MONEY).alias("collected_amount"),
        F.count(F.lit(1)).cast("long").alias("payment_count"),
    )


def case_exposure_by_type(cases_clean: DataFrame, customers_clean: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Number and amount of open cases per case type and the customer's risk rating."""
    open_cases = cases_clean.filter(F.col("case_status").isin(*policy.open_case_statuses))
    per_customer = open_cases.groupBy("customer_id", "case_type").agg(
        F.count(F.lit(1)).alias("_cases"), F.sum("case_amount").alias("_amount")
    )
    return _with_customer_attributes(per_customer, customers_clean).groupBy("case_type", "risk_rating").agg(
        F.sum("_cases").cast("long").alias("open_cases"),
        F.coalesce(F.sum("_amount"), _zero()).cast(MONEY).alias("open_case_amount"),
    )


def customer_receivables(status: DataFrame) -> DataFrame:
    """Per customer with reconciled invoices: amounts and mean days to payment."""
    return (
        status.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("invoice_amount").cast(MONEY).alias("total_invoice_amount"),
            F.sum("collected_amount").cast(MONEY).alias("collected_amount"),
            F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
            F.coalesce(F.sum(_overdue_part()), _zero()).cast(MONEY).alias("overdue_amount"),
            F.avg("days_to_payment").alias("avg_days_to_payment"),
        )
    )


def customer_contracts(contracts_clean: DataFrame) -> DataFrame:
    """Per customer: value of all clean contracts and number of Active ones."""
    return (
        contracts_clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("annual_contract_value"), _zero()).cast(MONEY).alias("contract_value"),
            F.count_if(F.col("contract_status") == "Active").cast("long").alias("active_contracts"),
        )
    )


def customer_open_cases(cases_clean: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per customer with clean cases: cases still open or in review."""
    return (
        cases_clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_if(F.col("case_status").isin(*policy.open_case_statuses)).cast("long").alias("open_cases"))
    )


def customer_report(
    customers_clean: DataFrame,
    receivables: DataFrame,
    contracts: DataFrame,
    open_cases: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Every clean customer with zero-filled figures, overdue ratio and status.

    The status uses the unrounded ratio; the published ratio is rounded
    afterwards, so a ratio of 0.30004 needs review yet shows as 0.3.
    """
    base = (
        customers_clean.join(receivables, "customer_id", "left")
        .join(contracts, "customer_id", "left")
        .join(open_cases, "customer_id", "left")
    )
    invoiced = F.coalesce(F.col("total_invoice_amount"), _zero())
    overdue = F.coalesce(F.col("overdue_amount"), _zero())
    outstanding = F.coalesce(F.col("outstanding_amount"), _zero())
    raw_ratio = F.coalesce(F.try_divide(overdue.cast("double"), invoiced.cast("double")), F.lit(0.0))
    status = (
        F.when((F.col("active_flag") == "N") & (outstanding > 0), F.lit("Review inactive account"))
        .when(exceeds_share(overdue, invoiced, policy.overdue_threshold), F.lit("Review overdue exposure"))
        .otherwise(F.lit("Ready"))
    )
    return base.select(
        "customer_id",
        "customer_name",
        "country",
        "industry",
        "company_size",
        "risk_rating",
        "account_manager",
        invoiced.cast(MONEY).alias("total_invoice_amount"),
        F.coalesce(F.col("collected_amount"), _zero()).cast(MONEY).alias("collected_amount"),
        outstanding.cast(MONEY).alias("outstanding_amount"),
        overdue.cast(MONEY).alias("overdue_amount"),
        round_half_even(raw_ratio, 4).alias("overdue_ratio"),
        F.coalesce(round_half_even(F.col("avg_days_to_payment"), 1), F.lit(0.0)).alias("avg_days_to_payment"),
        F.coalesce(F.col("contract_value"), _zero()).cast(MONEY).alias("contract_value"),
        F.coalesce(F.col("active_contracts"), F.lit(0)).cast("long").alias("active_contracts"),
        F.coalesce(F.col("open_cases"), F.lit(0)).cast("long").alias("open_cases"),
        status.alias("reporting_status"),
        (status != "Ready").alias("exception_flag"),
        "active_flag",
    )


# Days past due at the cut-off that open each ageing bucket, in order.
AGEING_BUCKETS = [
    ("not_due", None, 0),
    ("days_1_30", 1, 30),
    ("days_31_60", 31, 60),
    ("days_61_90", 61, 90),
    ("days_over_90", 91, None),
]


def receivables_ageing(status: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outstanding balance per customer split by days past due at the cut-off.

    Days past due are ``as_of - due_date`` for invoices with a balance; an
    invoice due on or after the cut-off is not yet due.  One row per non-NULL
    customer with a balance; the buckets add up to the customer's outstanding
    amount.  A single aggregate, combined map-side.
    """
    overdue_days = F.datediff(F.lit(policy.as_of), F.col("due_date"))
    amount = F.col("outstanding_amount")

    def bucket(lo, hi):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (overdue_days >= lo)
        if hi is not None:
            cond = cond & (overdue_days <= hi)
        return F.coalesce(F.sum(F.when(cond, amount)), _zero()).cast(MONEY)

    return (
        status.filter(F.col("customer_id").isNotNull() & (amount > 0))
        .groupBy("customer_id")
        .agg(
            F.sum(amount).cast(MONEY).alias("outstanding_amount"),
            *[bucket(lo, hi).alias(name) for name, lo, hi in AGEING_BUCKETS],
            F.count(F.lit(1)).cast("long").alias("open_invoices"),
        )
    )
