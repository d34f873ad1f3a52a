"""Tables that several steps of a job need are derived once, and stored without what can be added later."""

from __future__ import annotations

import os

import pytest

from ledgerline import jobs
from ledgerline.functions import parse_iso_date
from ledgerline.plans import kpis
from ledgerline.plans.extracts import Extracts
from ledgerline.sources import checkpoint_dir, write_csv_report


@pytest.fixture
def stored(spark):
    """Names and paths of the intermediate tables that the test has stored so far."""
    folder = f"{checkpoint_dir(spark).removeprefix('file:')}/tables"
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))
    return lambda: sorted((t.split("-", 1)[1], f"{folder}/{t}") for t in set(os.listdir(folder)) - before)


def _names(tables):
    return [name for name, _ in tables]


def test_clean_tables_are_written_once(spark, sf0001, stored):
    jobs.publish_clean_tables(spark, sf0001)
    assert stored() == []


def test_reporting_pack_keeps_positions_only_where_rules_need_them(spark, sf0001, stored):
    jobs._write_clean_tables(jobs.Run(spark, sf0001), with_positions=True)
    assert _names(stored()) == ["contracts", "invoices", "status"]


def test_small_tables_that_rules_look_up_are_stored(spark, sf0001, stored):
    jobs.exception_stage_refresh(spark, sf0001)
    names = _names(stored())
    assert {"repeated-invoices", "negative-payments", "ended-contracts"} <= set(names)
    assert "status" not in names


def test_amounts_are_summed_by_month_and_not_by_customer(spark):
    # Made-up invoices; the customer without an id has a High rating.
    status = spark.sql("""SELECT * FROM VALUES
        ('2025-01', 'A', 10.00BD, 4.00BD, 6.00BD, true, 3),
        ('2025-01', 'A', 20.00BD, 20.00BD, 0.00BD, false, null),
        ('2025-01', null, 5.00BD, 0.00BD, 5.00BD, false, 8)
        AS t(reporting_month, customer_id, invoice_amount, collected_amount, outstanding_amount, is_overdue, days_to_payment)""")
    customers = spark.createDataFrame([("A", "Y", "Low"), (None, "Y", "High")], "customer_id string, active_flag string, risk_rating string")
    assert kpis._customer_months(status, customers).filter("customer_id IS NOT NULL AND _revenue IS NOT NULL").isEmpty()
    month = [float(v) for v in kpis.monthly_receivables(status, customers).drop("reporting_month").first()]
    assert month == [1, 1, 35, 24, 11, 6, 5.5, 1]


def test_dates_are_exact_days(spark):
    # Made-up dates: only the first is a day written as yyyy-MM-dd.
    texts = ["2024-02-29", "2023-02-29", "2024-02-29\n", "2024-02-2 ", "2024-02-29T", "2024-2-29"]
    rows = spark.createDataFrame([(t,) for t in texts], "day string").select(parse_iso_date("day").cast("string"))
    assert [r[0] for r in rows.collect()] == ["2024-02-29"] + [None] * 5


def test_findings_are_numbered_without_their_texts(spark, sf0001, stored):
    log = jobs.Run(spark, sf0001, shared=True).exception_log()
    ranked = dict(stored())["ranked"]
    assert not {"description", "suggested_action", "exception_type"} & set(spark.read.parquet(ranked).columns)
    assert log.filter("description IS NULL OR suggested_action IS NULL OR severity IS NULL").isEmpty()


def test_csv_text_is_parsed_once(spark, sf0001, tmp_path, stored):
    write_csv_report(spark.read.parquet(f"{sf0001}/customers.parquet"), f"{tmp_path}/customers")
    extracts = Extracts(spark, str(tmp_path), "csv")
    rows = extracts.raw("customers")
    assert extracts.unchecked("customers") is rows
    assert _names(stored()) == ["customers"]
    assert all(f.endswith(".parquet") for f in rows.inputFiles())


def test_customer_sums_are_derived_once(spark, sf0001, stored):
    jobs.mart_operational_summary(spark, sf0001)
    assert _names(stored()) == ["customer-months"]


def test_months_and_countries_come_from_stored_changes(spark, sf0001, stored):
    jobs.collection_effectiveness_index(spark, sf0001)
    assert _names(stored()) == ["country-changes"]
