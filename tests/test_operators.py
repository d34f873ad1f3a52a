"""Generic operators against brute-force versions on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import first_per_key, number_rows, with_key_count
from ledgerline.plans import marts
from ledgerline.sources import read_csv_report, write_csv_report


def _rows(spark):
    # Keys with repeats, a hot key, and missing keys; "ord" gives stored order.
    data = [("k1", 3, "c"), ("k1", 1, "a"), (None, 5, "n2"), ("k2", 2, "b"), (None, 4, "n1")]
    data += [("hot", 100 + i, f"h{i}") for i in range(50)]
    return spark.createDataFrame(data, "key string, _ord long, payload string"), data


def test_first_per_key_matches_brute_force(spark):
    df, data = _rows(spark)
    got = {(r["key"], r["_ord"], r["payload"]) for r in first_per_key(df.repartition(7), ["key"]).collect()}
    best = {}
    for key, order, payload in data:
        if key not in best or order < best[key][0]:
            best[key] = (order, payload)
    assert got == {(k, o, p) for k, (o, p) in best.items()}


def test_key_counts_treat_missing_keys_as_one_value(spark):
    df, data = _rows(spark)
    got = {(r["key"], r["_ord"]): r["_copies"] for r in with_key_count(df, ["key"]).collect()}
    for key, order, _ in data:
        assert got[(key, order)] == sum(1 for k, _, _ in data if k == key)


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    numbered = number_rows(df.repartition(11), [F.col("a"), F.col("b")], "n", partitions=6).collect()
    ordered = sorted(numbered, key=lambda r: (r["a"], r["b"]))
    assert [r["n"] for r in ordered] == list(range(1, 5001))


def test_rank_at_most_matches_brute_force_with_ties(spark):
    values = [50, 40, 40, 30, 30, 30, 20, 10] + [0] * 30
    groups = spark.createDataFrame(
        [(f"c{i}", float(v)) for i, v in enumerate(values)], "customer_id string, outstanding_amount double"
    )
    for k in [1, 2, 3, 4, 6, 7, 9, 100]:
        got = {(r["customer_id"], r["outstanding_rank"]) for r in marts.rank_at_most(groups, k).collect()}
        expected = set()
        for i, v in enumerate(values):
            rank = 1 + sum(1 for w in values if w > v)
            if rank <= k:
                expected.add((f"c{i}", rank))
        assert got == expected, k


def test_csv_round_trip_keeps_text_and_header(spark, tmp_path):
    # Made-up texts with commas, quotes and a missing value.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', None), ("plain", "x", "y")], "c1 string, c2 string, c3 string"
    )
    path = str(tmp_path / "report")
    write_csv_report(df, path)
    back = read_csv_report(spark, path)
    assert back.columns == ["c1", "c2", "c3"]
    assert sorted(tuple(r) for r in back.collect()) == [("a,b", 'say "hi"', None), ("plain", "x", "y")]
    write_csv_report(df.limit(0), path)
    empty = read_csv_report(spark, path)
    assert empty.columns == ["c1", "c2", "c3"] and empty.count() == 0


def test_publish_report_csv_reads_back_the_log(spark, sf0001):
    back = jobs.publish_report_csv(spark, sf0001)
    log = jobs.exception_report(spark, sf0001)
    assert back.columns == log.columns
    assert back.count() == log.count()
    assert back.exceptAll(log.select([F.col(c).cast("string") for c in log.columns])).count() == 0


def test_approximate_customer_counts_within_five_percent(spark, sf001):
    est = {r["reporting_month"]: r for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    exact = {r["reporting_month"]: r for r in jobs.monthly_receivables(spark, sf001).collect()}
    assert set(est) == set(exact)
    for month, r in exact.items():
        for e, x in [("total_customers_est", "total_customers"), ("active_customers_est", "active_customers")]:
            assert abs(est[month][e] - r[x]) <= 0.05 * r[x]


def test_missing_column_fails_the_load(spark, tmp_path):
    # A made-up invoices extract without its status column.
    spark.createDataFrame([("I1", "C1")], "invoice_id string, customer_id string").write.parquet(
        str(tmp_path / "invoices.parquet")
    )
    from ledgerline.sources import MissingColumnError, read_extract

    with pytest.raises(MissingColumnError, match="invoice_date"):
        read_extract(spark, str(tmp_path), "invoices")


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        small = sorted(tuple(str(v) for v in r) for r in jobs.exception_report(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    large = sorted(tuple(str(v) for v in r) for r in jobs.exception_report(spark, sf0001).collect())
    assert small == large


def test_quality_report_survives_a_missing_column(spark, sf0001, tmp_path):
    # A copy of the small extracts whose invoices lack the status column.
    from ledgerline.sources.schemas import RECEIVABLES_TABLES

    for t in RECEIVABLES_TABLES:
        table = spark.read.parquet(f"{sf0001}/{t}.parquet")
        if t == "invoices":
            table = table.drop("status")
        table.write.parquet(str(tmp_path / f"{t}.parquet"))
    rows = {(r["check_name"], r["table_name"]): r for r in jobs.quality_report(spark, str(tmp_path)).collect()}
    assert len(rows) == 30
    required = rows[("required_columns_exist", "invoices")]
    assert (required["records_checked"], required["failed_records"], required["status"]) == (7, 1, "FAIL")
    status = rows[("valid_invoice_status", "invoices")]
    assert status["failed_records"] == status["records_checked"] > 0
