"""Hand-computed cases at the boundaries of rules, and run parameters."""

from __future__ import annotations

import datetime as dt
import shutil
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions import parse_amount_text
from ledgerline.plans import kpis, marts
from ledgerline.policy import DEFAULT_POLICY
from ledgerline.sources import read_csv_report, read_extract, write_csv_report
from ledgerline.sources.schemas import RAW_COLUMNS

CLOSE = "month string, business_unit string, actual_eur string, plan_eur string, owner string"


def close_rows(spark, *amounts):
    return spark.createDataFrame([("2025-01", str(i), a, p, "x") for i, (a, p) in enumerate(amounts)], CLOSE)


def test_overdue_ratio_of_exactly_the_threshold_is_ready(spark):
    names = "customer_name string, country string, industry string, company_size string, risk_rating string, account_manager string"
    customers = spark.createDataFrame([(c, *["x"] * 6, "Y") for c in "ab"], f"customer_id string, {names}, active_flag string")
    money = "decimal(18,2)"
    receivables = spark.createDataFrame(
        [("a", Decimal("1002.00"), Decimal("300.60")), ("b", Decimal("1002.00"), Decimal("300.61"))],
        f"customer_id string, total_invoice_amount {money}, overdue_amount {money}",
    ).selectExpr("*", f"cast(0 as {money}) collected_amount", f"cast(0 as {money}) outstanding_amount", "0.0D avg_days_to_payment")
    contracts = spark.createDataFrame([], f"customer_id string, contract_value {money}, active_contracts long")
    cases = spark.createDataFrame([], "customer_id string, open_cases long")
    report = kpis.customer_report(customers, receivables, contracts, cases)
    assert {r.customer_id: r.reporting_status for r in report.collect()} == {"a": "Ready", "b": "Review overdue exposure"}
    base = receivables.join(customers, "customer_id").withColumnRenamed("total_invoice_amount", "invoice_amount")
    month = spark.createDataFrame(
        [], f"reporting_month date, total_revenue {money}, collection_rate double, overdue_rate double, target_revenue {money}, target_achievement_rate double"
    )
    export = marts.dashboard_export(base, month)
    assert {r.customer_id: r.reporting_status for r in export.collect()} == {"a": "Ready", "b": "High Overdue"}


def test_csv_report_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    rows = [("HIGH ", " a"), ('say "x", y', "two\nlines"), ("é", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv_report(df, str(tmp_path / "report"))
    found = {(r.a, r.b or None) for r in read_csv_report(spark, str(tmp_path / "report")).collect()}
    assert found == set(rows)


def test_close_of_an_empty_sheet_without_headers_returns_zeros(spark, tmp_path):
    spark.createDataFrame([], "other string").write.parquet(str(tmp_path / "close_input.parquet"))
    row = jobs.monthly_close_report(spark, str(tmp_path)).collect()
    assert [(r.rows_processed, r.quality_issues, r.report_status) for r in row] == [(0, 0, "ready")]


def test_part_files_are_ordered_by_number(spark, tmp_path):
    folder = tmp_path / "invoices.parquet"
    folder.mkdir()
    columns = ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS["invoices"])
    for part in (99999, 100000):
        made = tmp_path / str(part)
        empty = spark.createDataFrame([tuple([None] * len(RAW_COLUMNS["invoices"]))], columns)
        empty.withColumn("invoice_id", F.lit("same")).withColumn("status", F.lit(str(part))).coalesce(1).write.parquet(str(made))
        shutil.copy(next(made.glob("part-*.parquet")), folder / f"part-{part}-one-write.parquet")
    assert [r.status for r in jobs.dedupe_keep_first(spark, str(tmp_path)).collect()] == ["99999"]


def test_another_cut_off_changes_what_is_overdue(spark, sf0001):
    early = replace(DEFAULT_POLICY, as_of=dt.date(2024, 6, 30))
    found = jobs.invoice_payment_status(spark, sf0001, policy=early).filter("is_overdue")
    assert found.count() > 0
    assert found.filter(F.col("due_date") >= F.lit(early.as_of)).isEmpty()


def test_uncapped_log_holds_every_finding(spark, sf0001):
    status = jobs.invoice_payment_status(spark, sf0001)
    log = jobs.full_exception_run(spark, sf0001)
    counts = {r.exception_type: r["count"] for r in log.groupBy("exception_type").count().collect()}
    assert counts["Invoice without payment"] == status.filter("collected_amount = 0").count()
    assert counts["Overdue invoice"] == status.filter("is_overdue").count()
    assert counts["Payment after due date"] == status.filter("paid_after_due_date").count()
    capped = jobs.exception_report(spark, sf0001)
    assert capped.select("reporting_month", "customer_id", "description").exceptAll(
        log.select("reporting_month", "customer_id", "description")
    ).isEmpty()
    assert log.filter("exception_type = 'Contract expired but invoice active' AND contract_id IS NULL").isEmpty()


@pytest.mark.parametrize("date_format", ["yyyy-MM-dd", "dd.MM.yyyy"])
def test_csv_extracts_give_the_same_summary(spark, sf0001, tmp_path, date_format):
    from ledgerline.sources.schemas import DATE_COLUMNS, RECEIVABLES_TABLES

    for table in RECEIVABLES_TABLES:
        raw = read_extract(spark, sf0001, table).coalesce(1).sortWithinPartitions("_ord").drop("_ord")
        for c in DATE_COLUMNS[table]:
            date = F.try_to_date(c, "yyyy-MM-dd")
            valid = F.date_format(date, "yyyy-MM-dd") == F.col(c)
            local = F.when(valid, F.date_format(date, date_format)).otherwise(F.col(c))
            raw = raw.withColumn(c, local)
        write_csv_report(raw, str(tmp_path / table))
    policy = replace(DEFAULT_POLICY, extract_format="csv", date_format=date_format)
    found = jobs.monthly_summary_view(spark, str(tmp_path), policy=policy)
    expected = jobs.monthly_summary_view(spark, sf0001)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_mixes_add_up_to_their_tables(spark, odd):
    payments, mix = jobs.clean_payments(spark, odd), jobs.payment_method_mix(spark, odd)
    total = payments.agg(F.count("*"), F.sum("payment_amount")).first()
    assert tuple(mix.agg(F.sum("payment_count"), F.sum("collected_amount")).first()) == tuple(total)
    cases = jobs.clean_cases(spark, odd).filter("case_status IN ('Open', 'In Review')")
    exposure = jobs.case_exposure_by_type(spark, odd)
    assert exposure.agg(F.sum("open_cases"), F.sum("open_case_amount")).first() == cases.agg(F.count("*"), F.sum("case_amount")).first()


def test_worklist_counts_every_finding_of_known_customers(spark, sf0001):
    log = jobs.full_exception_run(spark, sf0001)
    found = {r.customer_id: r for r in jobs.account_manager_worklist(spark, sf0001).collect()}
    counts = {r.customer_id: r["count"] for r in log.groupBy("customer_id").count().collect()}
    for customer, r in found.items():
        assert r.critical_exceptions + r.high_exceptions + r.medium_exceptions + r.low_exceptions == counts[customer]
    report = jobs.customer_report(spark, sf0001)
    assert {r.customer_id for r in report.filter("exception_flag").collect()} <= set(found)


def test_close_and_transactions_run_from_csv(spark, sf0001, tmp_path):
    for table in ("close_input", "transactions"):
        raw = read_extract(spark, sf0001, table).coalesce(1).sortWithinPartitions("_ord").drop("_ord")
        if table == "transactions":
            date = F.try_to_date("transaction_date", "yyyy-MM-dd")
            raw = raw.withColumn("transaction_date", F.when(F.date_format(date, "yyyy-MM-dd") == F.col("transaction_date"), F.date_format(date, "dd.MM.yyyy")).otherwise(F.col("transaction_date")))
        write_csv_report(raw, str(tmp_path / table))
    policy = replace(DEFAULT_POLICY, extract_format="csv", date_format="dd.MM.yyyy")
    for job in (jobs.close_variance, jobs.txn_validation_counts, jobs.txn_monthly_totals):
        # Empty text arrives as missing, which changes no figure.
        found, expected = (df.drop("month", "owner") for df in (job(spark, str(tmp_path), policy=policy), job(spark, sf0001)))
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_close_amounts_are_rounded_once(spark):
    texts = ["0.00499999999999", "0.005", " -1e3 ", "1e17", "48 200", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [str(r[0]) for r in rows.select(parse_amount_text("t")).collect()] == ["0.00", "0.01", "-1000.00", "None", "None", "None"]
