"""Jobs over a landing folder of extracts.

Each job takes a SparkSession and the folder holding the extracts
(``<folder>/<table>.parquet``) and returns a DataFrame.  An optional
:class:`~ledgerline.policy.Policy` sets the cut-off date, caps, windows and
the format of the extracts.  Jobs that publish a
table write it under :func:`ledgerline.sources.output_root` (replacing earlier
output) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.functions import missing_to_null
from ledgerline.plans import analysis, close, cleaning, exceptions, kpis, marts, quality, serving, transactions
from ledgerline.plans.extracts import Extracts
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources import (
    ORD,
    RECEIVABLES_TABLES,
    checkpoint_dir,
    materialize,
    read_csv_report,
    table_path,
    write_csv_report,
    write_table,
    write_text_summary,
)
from ledgerline.sources.schemas import DATE_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS


def _extracts(spark: SparkSession, folder: str, policy: Policy, require: bool = True) -> Extracts:
    """The extracts of a folder, in the format that the policy names."""
    return Extracts(spark, folder, policy.extract_format, require=require, date_format=policy.date_format)


class Run:
    """Shared inputs of one job run: extracts, cleaned tables and KPIs, built lazily."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, shared: bool = False
    ):
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self.shared = shared
        self.x = _extracts(spark, folder, policy)
        self.clean = cleaning.CleanTables(self.x, policy)
        self._memo: dict[str, DataFrame] = {}

    def shared_table(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` stored once when this run feeds it to several outputs, else as is."""
        return materialize(df, name) if self.shared else df

    def status(self) -> DataFrame:
        return self.memo("status", lambda: self.shared_table("status", self.clean.status))

    def memo(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # KPI building blocks -------------------------------------------------
    def monthly_receivables(self) -> DataFrame:
        return self.memo(
            "monthly_receivables",
            lambda: kpis.monthly_receivables(self.status(), self.clean.customer_flags),
        )

    def monthly_cases(self) -> DataFrame:
        return self.memo("monthly_cases", lambda: kpis.monthly_cases(self.clean.cases, self.policy))

    def monthly_target_totals(self) -> DataFrame:
        return self.memo(
            "monthly_target_totals", lambda: kpis.monthly_target_totals(self.x.typed("monthly_targets"))
        )

    def monthly_summary(self) -> DataFrame:
        return self.memo(
            "monthly_summary",
            lambda: kpis.monthly_summary(
                self.monthly_receivables(), self.monthly_cases(), self.monthly_target_totals()
            ),
        )

    def customer_report(self) -> DataFrame:
        return self.memo(
            "customer_report",
            lambda: self.shared_table(
                "customer_report",
                kpis.customer_report(
                    self.clean.customers,
                    kpis.customer_receivables(self.status()),
                    kpis.customer_contracts(self.clean.contracts),
                    kpis.customer_open_cases(self.clean.cases, self.policy),
                    self.policy,
                ),
            ),
        )

    # Exceptions ----------------------------------------------------------
    def exception_rules(self) -> list[DataFrame]:
        return self.memo(
            "exception_rules",
            lambda: exceptions.exception_rules(
                self.x.normalized("invoices"),
                self.x.normalized("customers"),
                self.x.normalized("payments"),
                self.status(),
                self.clean.customer_flags,
                self.clean.contracts,
                self.customer_report(),
                self.policy,
                self.shared_table,
            ),
        )

    def exception_log(self) -> DataFrame:
        return self.memo("exception_log", lambda: exceptions.exception_log(self.exception_rules(), self.policy))

    def flagged_customers(self) -> DataFrame:
        return self.memo(
            "flagged_customers",
            lambda: exceptions.flag_customers(
                self.customer_report(), exceptions.logged_customers(self.exception_rules(), self.policy)
            ),
        )

    # Quality and serving -------------------------------------------------
    def raw_tables(self) -> dict[str, DataFrame]:
        return {t: self.x.unchecked(t) for t in RECEIVABLES_TABLES}

    def quality_report(self) -> DataFrame:
        return self.memo(
            "quality_report", lambda: quality.quality_report(self.spark, self.raw_tables(), self.policy)
        )

    def snapshot(self, month: str | None = None) -> DataFrame:
        return serving.period_snapshot(self.monthly_summary(), month)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, table_path(self.spark, name, self.folder))


# Cleaning -----------------------------------------------------------------


def dedupe_keep_first(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First raw invoice row per invoice id in stored order, columns unchanged."""
    from ledgerline.operators import first_per_key

    raw = _extracts(spark, folder, policy).raw("invoices")
    keyed = raw.withColumn("_key", missing_to_null("invoice_id"))
    return first_per_key(keyed, ["_key"]).drop("_key", "_ord")


def _publish_clean(spark, folder, name, pick, policy) -> DataFrame:
    run = Run(spark, folder, policy)
    df = cleaning.published(pick(run.clean), cleaning.CLEAN_COLUMNS.get(name, cleaning.STATUS_COLUMNS))
    return run.publish(name, df)


def clean_customers(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the clean customer master."""
    return _publish_clean(spark, folder, "clean_customers", lambda c: c.customers, policy)


def clean_contracts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish clean contracts."""
    return _publish_clean(spark, folder, "clean_contracts", lambda c: c.contracts, policy)


def clean_invoices(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish clean invoices."""
    return _publish_clean(spark, folder, "clean_invoices", lambda c: c.invoices, policy)


def clean_payments(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish clean payments."""
    return _publish_clean(spark, folder, "clean_payments", lambda c: c.payments, policy)


def clean_cases(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish clean cases."""
    return _publish_clean(spark, folder, "clean_cases", lambda c: c.cases, policy)


def invoice_payment_status(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the reconciled invoice table."""
    return _publish_clean(spark, folder, "invoice_payment_status", lambda c: c.status, policy)


# KPIs ---------------------------------------------------------------------


def monthly_receivables(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly invoice totals, distinct customers and High-risk invoice counts."""
    return Run(spark, folder, policy).monthly_receivables()


def approx_monthly_customers(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sketch-based distinct customers per invoice month."""
    run = Run(spark, folder, policy)
    return kpis.approx_monthly_customers(run.clean.status, run.clean.customer_flags)


def monthly_cases(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly open, closed and total amount of clean cases."""
    return Run(spark, folder, policy).monthly_cases()


def monthly_target_totals(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly target revenue over all countries and product lines."""
    return Run(spark, folder, policy).monthly_target_totals()


def period_change(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Month-on-month revenue change."""
    return kpis.period_change(Run(spark, folder, policy).monthly_receivables())


def monthly_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the monthly KPI table."""
    run = Run(spark, folder, policy)
    return run.publish("monthly_summary", run.monthly_summary())


def monthly_summary_view(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The monthly KPI table as a lazy DataFrame, without publishing it."""
    return Run(spark, folder, policy).monthly_summary()


def customer_receivables(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer invoice totals."""
    return kpis.customer_receivables(Run(spark, folder, policy).clean.status)


def customer_contracts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer contract value and active contracts."""
    return kpis.customer_contracts(Run(spark, folder, policy).clean.contracts)


def customer_open_cases(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer open cases."""
    return kpis.customer_open_cases(Run(spark, folder, policy).clean.cases, policy)


def receivables_ageing(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outstanding balance per customer by days past due at the cut-off."""
    return kpis.receivables_ageing(Run(spark, folder, policy).status(), policy)


def payment_method_mix(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly collected amount and number of payments by payment method."""
    return kpis.payment_method_mix(Run(spark, folder, policy).clean.payments)


def case_exposure_by_type(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open cases and their amount by case type and customer risk rating."""
    run = Run(spark, folder, policy)
    return kpis.case_exposure_by_type(run.clean.cases, run.clean.customers, policy)


def receivables_cube(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish monthly receivables for every choice of country, industry and risk rating, totals included."""
    run = Run(spark, folder, policy)
    return run.publish("receivables_cube", analysis.receivables_cube(run.status(), run.clean.customers))


def country_target_attainment(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly revenue and collection rate of each country against its targets."""
    run = Run(spark, folder, policy)
    return analysis.country_target_attainment(run.status(), run.clean.customers, run.x.typed("monthly_targets"))


def collection_effectiveness_index(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Collected amount against opening plus newly invoiced receivables, per month and country."""
    clean = Run(spark, folder, policy).clean
    return analysis.collection_effectiveness(clean.invoices, clean.payments, clean.customers)


def invoice_version_history(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How each invoice changed between extracts, and when each version was current."""
    raw = Run(spark, folder, policy).x.raw("invoices")
    return analysis.invoice_versions(raw, missing_to_null("invoice_id").isNotNull(), ORD)


def customer_report(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the customer receivables table."""
    run = Run(spark, folder, policy)
    return run.publish("customer_report", run.customer_report().select(*kpis.CUSTOMER_REPORT_COLUMNS))


# Exceptions -----------------------------------------------------------------


def _rule(spark: SparkSession, folder: str, index: int, policy: Policy) -> DataFrame:
    rules = Run(spark, folder, policy).exception_rules()
    cols = exceptions.RULE_COLUMNS + (["contract_id"] if index == 9 else [])
    return rules[index].select(*cols)


def exc_duplicate_invoice(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every raw invoice row whose invoice id occurs more than once."""
    return _rule(spark, folder, 0, policy)


def exc_missing_customer(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw invoices whose customer is absent from the raw master."""
    return _rule(spark, folder, 1, policy)


def exc_negative_invoice(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw invoices with a negative amount."""
    return _rule(spark, folder, 2, policy)


def exc_negative_payment(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw payments with a negative amount, attributed to their invoice's customer."""
    return _rule(spark, folder, 3, policy)


def exc_unpaid_invoice(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First reconciled invoices with nothing collected."""
    return _rule(spark, folder, 4, policy)


def exc_overdue_invoice(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First overdue reconciled invoices."""
    return _rule(spark, folder, 5, policy)


def exc_late_payment(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First invoices whose latest payment came after the due date."""
    return _rule(spark, folder, 6, policy)


def exc_high_overdue_ratio(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers whose rounded overdue ratio exceeds the threshold."""
    return _rule(spark, folder, 7, policy)


def exc_inactive_open_invoice(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Invoices with a balance for inactive customers."""
    return _rule(spark, folder, 8, policy)


def exc_expired_contract(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First invoices dated after the end of an expired contract of their customer."""
    return _rule(spark, folder, 9, policy)


def exception_report(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the numbered exception log."""
    run = Run(spark, folder, policy, shared=True)
    return run.publish("exception_report", run.exception_log())


def full_exception_run(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the log of every finding, without caps, and the customer table flagged from it; return the log."""
    run = Run(spark, folder, policy.uncapped(), shared=True)
    log = run.publish("full_exception_report", exceptions.exception_log(run.exception_rules(), run.policy, sources=True))
    flagged = exceptions.flag_customers(run.customer_report(), log).select(*kpis.CUSTOMER_REPORT_COLUMNS)
    run.publish("fully_flagged_customers", flagged)
    return log


def account_manager_worklist(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers to follow up, with balances and all their findings by severity."""
    run = Run(spark, folder, policy.uncapped(), shared=True)
    return exceptions.worklist(run.customer_report(), run.exception_rules(), run.policy)


def flag_customers(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the customer table with exception flags."""
    run = Run(spark, folder, policy, shared=True)
    return run.publish("customer_report", run.flagged_customers().select(*kpis.CUSTOMER_REPORT_COLUMNS))


# Quality checks --------------------------------------------------------------


def _rule_checks(spark: SparkSession, folder: str, policy: Policy, names: list[str]) -> DataFrame:
    run = Run(spark, folder, policy)
    return quality.rule_checks(run.raw_tables(), names, run.policy)


def check_required_columns(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per extract, how many expected columns are absent."""
    return quality.required_columns(spark, Run(spark, folder, policy).raw_tables())


def check_not_null(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows with a missing critical value, per keyed extract."""
    return _rule_checks(spark, folder, policy, ["critical_fields_not_null"])


def check_unique_key(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows whose primary key occurs more than once, per keyed extract."""
    tables = Run(spark, folder, policy).raw_tables()
    parts = [quality.unique_key(tables[t], t) for t in ["customers", "invoices", "payments", "contracts", "cases"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_predicate(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A caller-supplied invalidity condition; here negative invoice amounts."""
    tables = Run(spark, folder, policy).raw_tables()
    return quality.predicate_check(
        tables["invoices"], "invoice_amount_non_negative", "invoices", "Critical", F.col("invoice_amount") < 0
    )


def check_foreign_key(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Child rows whose parent key is absent from the raw parent table."""
    parts = quality.foreign_keys(Run(spark, folder, policy).raw_tables())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enumerated columns holding a value outside their allowed set."""
    return _rule_checks(
        spark,
        folder,
        policy,
        ["valid_active_flag", "valid_invoice_status", "valid_contract_status", "valid_case_status"],
    )


def check_non_negative(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Money columns below zero."""
    return _rule_checks(
        spark,
        folder,
        policy,
        ["invoice_amount_non_negative", "payment_amount_non_negative", "target_revenue_non_negative"],
    )


def check_date_order(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Invoices due before they were issued."""
    return _rule_checks(spark, folder, policy, ["due_date_after_invoice_date"])


def check_date_window(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Payments dated outside the accepted window."""
    return _rule_checks(spark, folder, policy, ["payment_date_reasonable"])


def check_value_range(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Targets whose collection rate is missing or outside zero to one."""
    return _rule_checks(spark, folder, policy, ["target_collection_rate_valid"])


def quality_report(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the thirty-check audit report."""
    run = Run(spark, folder, policy)
    return run.publish("quality_report", run.quality_report())


# Dashboard and BI export -----------------------------------------------------


def period_snapshot(spark: SparkSession, folder: str, month: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The monthly summary row of a month, by default the latest."""
    return Run(spark, folder, policy).snapshot(month)


def customer_categories(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risk, overdue and collection labels of each published customer."""
    return serving.customer_categories(Run(spark, folder, policy, shared=True).flagged_customers())


def bi_export(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the flat BI table."""
    run = Run(spark, folder, policy, shared=True)
    return run.publish("bi_export", serving.bi_export(run.flagged_customers(), run.snapshot()))


def filter_domains(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct dashboard filter values."""
    run = Run(spark, folder, policy, shared=True)
    return serving.filter_domains(run.monthly_summary(), run.flagged_customers())


def customer_drilldown(
    spark: SparkSession,
    folder: str,
    countries=None,
    industries=None,
    risk_ratings=None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Published customers matching country, industry and risk lists (default: every value)."""
    return serving.customer_drilldown(Run(spark, folder, policy, shared=True).flagged_customers(), countries, industries, risk_ratings)


def top_outstanding_customers(spark: SparkSession, folder: str, k: int = 15, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The largest outstanding balances among drilled-down customers."""
    return serving.top_outstanding_customers(
        serving.customer_drilldown(Run(spark, folder, policy, shared=True).flagged_customers()), k
    )


def executive_overview(spark: SparkSession, folder: str, month: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Headline figures of a month plus High-risk overdue within the filter."""
    run = Run(spark, folder, policy, shared=True)
    return serving.executive_overview(run.snapshot(month), serving.customer_drilldown(run.flagged_customers()))


def exception_counts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exception counts by severity and the most frequent types."""
    return serving.exception_counts(Run(spark, folder, policy, shared=True).exception_log())


def report_series(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Metric series for the dashboard charts."""
    run = Run(spark, folder, policy, shared=True)
    return serving.report_series(run.monthly_summary(), run.quality_report())


# Loading and publishing runs ---------------------------------------------------

_EIGHT_EXTRACTS = [
    "customers",
    "invoices",
    "payments",
    "contracts",
    "cases",
    "monthly_targets",
    "close_input",
    "transactions",
]


def load_raw_extracts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Read the eight extracts by name and report rows and unparseable values per table.

    Fails on a missing documented column.  Typed copies are written for later
    stages; the returned table counts, per extract, stored rows, non-missing
    date texts that do not parse and money values that are NaN (for the close
    sheet: non-empty amount texts that are not plain numbers).
    """
    from ledgerline.functions import amount_text_parses, is_missing, parse_iso_date

    x = _extracts(spark, folder, policy)
    parts = []
    for name in _EIGHT_EXTRACTS:
        raw = x.raw(name)
        write_table(x.typed(name).drop("_ord"), table_path(spark, f"typed/{name}", folder))
        dates = [] if name in ("close_input", "monthly_targets") else DATE_COLUMNS[name]
        bad_dates = F.lit(0)
        for c in dates:
            bad_dates = bad_dates + F.when(
                ~is_missing(c) & parse_iso_date(F.col(c)).isNull(), F.lit(1)
            ).otherwise(F.lit(0))
        if name == "close_input":
            bad_amounts = F.lit(0)
            for c in ["actual_eur", "plan_eur"]:
                bad_amounts = bad_amounts + F.when(
                    F.col(c).isNotNull() & (F.col(c) != "") & ~amount_text_parses(c), F.lit(1)
                ).otherwise(F.lit(0))
        else:
            bad_amounts = F.lit(0)
            for c in MONEY_COLUMNS[name]:
                bad_amounts = bad_amounts + F.when(F.isnan(F.col(c)), F.lit(1)).otherwise(F.lit(0))
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.coalesce(F.sum(bad_dates), F.lit(0)).cast("long").alias("bad_date_values"),
                F.coalesce(F.sum(bad_amounts), F.lit(0)).cast("long").alias("bad_amount_values"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "bad_date_values", "bad_amount_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_rows(rows: list[tuple[str, DataFrame]], spark: SparkSession, name_col: str = "output_name") -> DataFrame:
    """One row per written table: its name and the number of rows stored."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_CLEAN_OUTPUTS = [
    ("clean_customers", "customers", lambda c: c.customers),
    ("clean_contracts", "contracts", lambda c: c.contracts),
    ("clean_invoices", "invoices", lambda c: c.invoices),
    ("clean_payments", "payments", lambda c: c.payments),
    ("clean_cases", "cases", lambda c: c.cases),
    ("invoice_payment_status", None, lambda c: c.status),
]


def _write_clean_tables(run: Run, with_positions: bool = False) -> list[tuple[str, DataFrame, DataFrame]]:
    """Publish the cleaned tables, each built from the stored ones before it.

    Published tables have no positions.  ``with_positions`` keeps those that the
    exception rules need, in a second copy of three tables.
    """
    written = []
    for name, source, pick in _CLEAN_OUTPUTS:
        cols = cleaning.CLEAN_COLUMNS.get(name, cleaning.STATUS_COLUMNS)
        table = source or "status"
        positioned = with_positions and table in ("contracts", "invoices", "status")
        if positioned:
            run.clean.store(table)
        stored = run.publish(name, cleaning.published(pick(run.clean), cols))
        if not positioned:
            run.clean.use(table, stored)
        rows_in = run.x.raw(source) if source else stored_clean_invoices(run)
        written.append((name, rows_in, stored))
    run.memo("status", lambda: run.clean.status)
    return written


def stored_clean_invoices(run: Run) -> DataFrame:
    return run.spark.read.parquet(table_path(run.spark, "clean_invoices", run.folder))


def publish_clean_tables(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the six processed tables and return rows read and written per table."""
    run = Run(spark, folder, policy)
    written = _write_clean_tables(run)
    parts = [
        rows_in.agg(F.count(F.lit(1)).cast("long").alias("rows_in")).select(
            F.lit(name).alias("table_name"),
            "rows_in",
            stored.agg(F.count(F.lit(1))).scalar().cast("long").alias("rows_out"),
        )
        for name, rows_in, stored in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ProcessedRun(Run):
    """A run whose cleaned tables are the published processed tables.

    Published tables carry only their documented columns.  With
    ``with_positions`` each processed row gets its stored position back from
    the raw extract (a processed row is the first raw row of its key), which
    the order-dependent exception rules need.
    """

    _SOURCES = [
        ("customers", "clean_customers", "customers", "customer_id"),
        ("contracts", "clean_contracts", "contracts", "contract_id"),
        ("invoices", "clean_invoices", "invoices", "invoice_id"),
        ("payments", "clean_payments", "payments", "payment_id"),
        ("cases", "clean_cases", "cases", "case_id"),
        ("status", "invoice_payment_status", "invoices", "invoice_id"),
    ]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        with_positions: bool = False,
    ):
        super().__init__(spark, folder, policy, shared=with_positions)
        from ledgerline.operators import first_per_key

        for attr, name, source, key in self._SOURCES:
            stored = spark.read.parquet(table_path(spark, name, folder))
            # Only invoice rows and contracts feed order-dependent rules.
            if with_positions and attr in ("invoices", "status", "contracts"):
                # Typed ids are never empty texts, so these can stand for a missing id.  Plain
                # equality lets the join use the shuffle that finds the first rows.
                known = F.coalesce(F.col(key), F.lit(""))
                positions = first_per_key(self.x.typed(source).select(known.alias("_pos_key"), ORD), ["_pos_key"])
                stored = stored.join(positions, known == F.col("_pos_key"), "left").drop("_pos_key")
            self.clean._cache[attr] = stored
        self._memo["status"] = self.clean._cache["status"]
        customers = self.clean._cache["customers"]
        self.clean._cache["customer_keys"] = customers.select("customer_id").distinct()
        self.clean._cache["customer_flags"] = customers.select("customer_id", "active_flag", "risk_rating")


def _published(spark: SparkSession, folder: str, names: list[str]) -> bool:
    """True when every named table has been published."""
    for name in names:
        try:
            spark.read.parquet(table_path(spark, name, folder))
        except AnalysisException:
            return False
    return True


def _ensure_processed(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Publish the cleaning stage when its tables are not there yet (first run, or a stop before it)."""
    if not _published(spark, folder, [name for name, _, _ in _CLEAN_OUTPUTS]):
        _write_clean_tables(Run(spark, folder, policy))


def kpi_stage_refresh(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """From the published processed tables and raw targets, write the monthly summary and customer table.

    When the processed tables have not been published yet, the cleaning stage
    runs first.
    """
    _ensure_processed(spark, folder, policy)
    run = ProcessedRun(spark, folder, policy)
    summary = run.publish("monthly_summary", run.monthly_summary())
    report = run.publish("customer_report", run.customer_report().select(*kpis.CUSTOMER_REPORT_COLUMNS))
    return _count_rows([("monthly_summary", summary), ("customer_report", report)], spark)


def exception_stage_refresh(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the exception log from raw and processed tables and republish the customer table flagged.

    The flagged table is checkpointed before it replaces the customer table it
    was computed from.  Missing upstream tables (processed tables, customer
    table) are published first.
    """
    _ensure_processed(spark, folder, policy)
    if not _published(spark, folder, ["customer_report"]):
        kpi_stage_refresh(spark, folder, policy)
    run = ProcessedRun(spark, folder, policy, with_positions=True)
    stored_report = spark.read.parquet(table_path(spark, "customer_report", folder))
    run._memo["customer_report"] = stored_report
    log = run.publish("exception_report", run.exception_log())
    flagged = exceptions.flag_customers(stored_report, log).select(*kpis.CUSTOMER_REPORT_COLUMNS)
    checkpoint_dir(spark)
    final = run.publish("customer_report", flagged.checkpoint(eager=True))
    return _count_rows([("exception_report", log), ("customer_report", final)], spark)


def receivables_reporting_pack(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the whole receivables job and return rows written per output.

    Writes the quality report, six processed tables, the monthly summary,
    the exception log, the flagged customer table and the BI export, each
    replacing earlier output.  Failed checks do not stop the run.  Each cleaned
    table is derived once and stored with its rows' positions, and all later
    stages read the stored copies.
    """
    run = Run(spark, folder, policy, shared=True)
    outputs = [("quality_report", run.publish("quality_report", run.quality_report()))]
    outputs += [(name, stored) for name, _, stored in _write_clean_tables(run, with_positions=True)]
    summary = run.publish("monthly_summary", run.monthly_summary())
    outputs.append(("monthly_summary", summary))
    log = run.publish("exception_report", run.exception_log())
    outputs.append(("exception_report", log))
    flagged = run.publish(
        "customer_report",
        exceptions.flag_customers(run.customer_report(), log).select(*kpis.CUSTOMER_REPORT_COLUMNS),
    )
    outputs.append(("customer_report", flagged))
    export = run.publish("bi_export", serving.bi_export(flagged, serving.period_snapshot(summary)))
    outputs.append(("bi_export", export))
    return _count_rows(outputs, spark)


def publish_report_csv(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the exception log as headed CSV text and return it read back by header."""
    run = Run(spark, folder, policy, shared=True)
    path = table_path(spark, "reports/exception_report_csv", folder)
    write_csv_report(run.exception_log().select(*exceptions.LOG_COLUMNS), path)
    return read_csv_report(spark, path)


# SQL-style marts ---------------------------------------------------------------


class MartRun:
    """Typed raw extracts and the reporting base shared by the marts of one run."""

    def __init__(self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self.policy = policy
        self.x = _extracts(spark, folder, policy)
        self._base = None
        self._kpis = None

    @property
    def base(self) -> DataFrame:
        if self._base is None:
            self._base = marts.reporting_base(
                self.x.typed("invoices"), self.x.typed("payments"), self.x.typed("customers"), self.policy.as_of
            )
        return self._base

    @property
    def kpis(self) -> DataFrame:
        if self._kpis is None:
            self._kpis = marts.monthly_kpis(self.base, self.x.typed("monthly_targets"))
        return self._kpis


def mart_invoice_controls(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row of raw invoice control counts."""
    run = MartRun(spark, folder, policy)
    return marts.invoice_controls(run.x.typed("invoices"), run.x.typed("customers"))


def mart_reporting_base(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Valid-amount invoices with customer attributes and payment totals."""
    return MartRun(spark, folder, policy).base


def mart_monthly_kpis(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly KPIs of the reporting base."""
    return MartRun(spark, folder, policy).kpis


def mart_exceptions(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Uncapped, numbered SQL-style exception list."""
    run = MartRun(spark, folder, policy)
    return marts.exceptions(run.base, run.policy)


def mart_dashboard_export(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer export with the latest month's KPIs."""
    run = MartRun(spark, folder, policy)
    return marts.dashboard_export(run.base, run.kpis, run.policy)


def mart_outstanding_rank(spark: SparkSession, folder: str, k: int = 10, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers ranked by outstanding amount, ranks up to k."""
    return marts.outstanding_rank(MartRun(spark, folder, policy).base, k)


def mart_operational_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly operations view with two all-time figures."""
    run = MartRun(spark, folder, policy)
    sums = materialize(marts.customer_months(run.base), "customer-months")
    kpis_ = marts.monthly_kpis(sums, run.x.typed("monthly_targets"))
    return marts.operational_summary(sums, kpis_, run.x.typed("cases"))


def sql_marts_refresh(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rebuild the seven marts from the typed raw extracts and write each; return rows written.

    The reporting base and monthly KPIs are written first and the other marts
    are built from the stored copies.
    """
    run = MartRun(spark, folder, policy)
    base = write_table(run.base, table_path(spark, "marts/reporting_base", folder))
    kpis_ = write_table(
        marts.monthly_kpis(base, run.x.typed("monthly_targets")), table_path(spark, "marts/monthly_kpis", folder)
    )
    outputs = [
        ("invoice_controls", marts.invoice_controls(run.x.typed("invoices"), run.x.typed("customers"))),
        ("exceptions", marts.exceptions(base, run.policy)),
        ("dashboard_export", marts.dashboard_export(base, kpis_, run.policy)),
        ("outstanding_rank", marts.outstanding_rank(base)),
        ("operational_summary", marts.operational_summary(base, kpis_, run.x.typed("cases"))),
    ]
    written = [("reporting_base", base), ("monthly_kpis", kpis_)]
    written += [(name, write_table(df, table_path(spark, f"marts/{name}", folder))) for name, df in outputs]
    return _count_rows(written, spark)


# Monthly close -------------------------------------------------------------------


def _close_input(spark: SparkSession, folder: str, policy: Policy) -> DataFrame:
    return _extracts(spark, folder, policy, require=False).raw("close_input")


def close_input_errors(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Close rows and amount fields that do not parse."""
    return close.input_errors(_close_input(spark, folder, policy))


def close_variance(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per close row: variance, status and action."""
    return close.variance(_close_input(spark, folder, policy), policy)


def close_issues(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quality issues of each close row."""
    return close.issues(_close_input(spark, folder, policy))


def close_unit_scorecard(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per business unit close totals."""
    return close.unit_scorecard(close.variance(_close_input(spark, folder, policy), policy))


def close_control_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row of close totals with the report status."""
    rows = _close_input(spark, folder, policy)
    return close.control_summary(close.variance(rows, policy), close.issues(rows))


def close_issue_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Close issue counts by unit and severity."""
    return close.issue_summary(close.issues(_close_input(spark, folder, policy)))


def close_audit_log(spark: SparkSession, folder: str, run_id: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Four audit rows for the close run."""
    rows = _close_input(spark, folder, policy)
    return close.audit_log(rows, close.variance(rows, policy), close.issues(rows), run_id or policy.run_id)


def monthly_close_report(spark: SparkSession, folder: str, run_id: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the close: stop on a missing column or unparseable amount, else publish six outputs.

    Returns the control summary row.  Outputs are written even when the close
    is blocked by quality issues.
    """
    rows = _close_input(spark, folder, policy)
    absent = close.missing_columns(rows)
    if absent:
        if not rows.isEmpty():
            raise close.CloseInputError(f"close input has no column '{absent[0]}'")
        rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in close.CLOSE_COLUMNS))
    errors = close.input_errors(rows).limit(1).collect()
    if errors:
        e = errors[0]
        raise close.CloseInputError(
            f"close input amount '{e['field']}' of business unit '{e['business_unit']}' "
            f"(month {e['month']}) is not a number: {e['value']!r}"
        )
    report = write_table(close.variance(rows, policy), table_path(spark, "close/monthly_report", folder))
    issue_rows = write_table(close.issues(rows), table_path(spark, "close/quality_issues", folder))
    write_table(close.unit_scorecard(report), table_path(spark, "close/business_unit_scorecard", folder))
    summary = write_table(close.control_summary(report, issue_rows), table_path(spark, "close/control_summary", folder))
    write_table(close.issue_summary(issue_rows), table_path(spark, "close/exception_summary", folder))
    write_table(
        close.audit_log(rows, report, issue_rows, run_id or policy.run_id),
        table_path(spark, "close/audit_log", folder),
    )
    return summary


# Transactions ---------------------------------------------------------------------


def _labelled(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return transactions.quarantine(_extracts(spark, folder, policy).typed("transactions"), policy)


def txn_quarantine(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every transaction labelled OK or REJECTED with a reason; accepted and rejected rows are also published apart."""
    labelled = write_table(_labelled(spark, folder, policy), table_path(spark, "transactions/labelled", folder))
    write_table(transactions.accepted(labelled), table_path(spark, "transactions/accepted", folder))
    write_table(transactions.rejected(labelled), table_path(spark, "transactions/rejected", folder))
    return labelled


def txn_validation_counts(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Transactions per validation status."""
    return transactions.validation_counts(_labelled(spark, folder, policy))


def txn_monthly_totals(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted amount per month and business unit."""
    return transactions.monthly_totals(transactions.accepted(_labelled(spark, folder, policy)))


def txn_segment_totals(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted amount per segment."""
    return transactions.segment_totals(transactions.accepted(_labelled(spark, folder, policy)))


def txn_dimensions(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct unit, region and segment combinations among accepted transactions."""
    return transactions.dimensions(transactions.accepted(_labelled(spark, folder, policy)))


def txn_executive_summary(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accepted record count and total, also written as a text summary."""
    summary = transactions.executive_summary(transactions.accepted(_labelled(spark, folder, policy)))
    stored = write_table(summary, table_path(spark, "transactions/executive_summary", folder))
    write_text_summary(transactions.summary_lines(stored), "line", table_path(spark, "transactions/executive_summary_text", folder))
    return stored


def transaction_validation_run(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate the transactions extract and publish accepted and rejected rows and the summaries."""
    from ledgerline.sources import check_columns

    x = _extracts(spark, folder, policy, require=False)
    check_columns(x.raw("transactions"), "transactions")
    labelled = write_table(
        transactions.quarantine(x.typed("transactions"), policy), table_path(spark, "transactions/labelled", folder)
    )
    ok = write_table(transactions.accepted(labelled), table_path(spark, "transactions/accepted", folder))
    bad = write_table(transactions.rejected(labelled), table_path(spark, "transactions/rejected", folder))
    counts = write_table(transactions.validation_counts(labelled), table_path(spark, "transactions/validation_report", folder))
    monthly = write_table(transactions.monthly_totals(ok), table_path(spark, "transactions/monthly_summary", folder))
    dims = write_table(transactions.dimensions(ok), table_path(spark, "transactions/business_metadata", folder))
    summary = write_table(transactions.executive_summary(ok), table_path(spark, "transactions/executive_summary", folder))
    write_text_summary(transactions.summary_lines(summary), "line", table_path(spark, "transactions/executive_summary_text", folder))
    return _count_rows(
        [
            ("accepted", ok),
            ("rejected", bad),
            ("validation_report", counts),
            ("monthly_summary", monthly),
            ("business_metadata", dims),
            ("executive_summary", summary),
        ],
        spark,
    )
