"""Follow-up plans on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import join_one_edit_apart
from ledgerline.plans import history, matching, payment_times

INVOICE = "invoice_id string, customer_id string, invoice_date string, due_date string, invoice_amount double, currency string, status string, extracted_at timestamp"
PAYMENT = "payment_id string, invoice_id string, payment_date string, payment_amount double, payment_method string, extracted_at timestamp"


def _at(month, day):
    return dt.datetime(2024, month, day, 12, tzinfo=dt.timezone.utc)


def _stored(df):
    return df.coalesce(1).withColumn("_ord", F.monotonically_increasing_id())


def test_positions_follow_late_and_replaced_rows(spark):
    invoices = _stored(spark.createDataFrame([
        # The copy that is stored first arrives last, and is invalid.
        ("A", "C", "2024-01-05", "2024-02-10", -1.0, "EUR", "Open", _at(4, 2)),
        ("A", "C", "2024-01-05", "2024-02-10", 100.0, "EUR", "Open", _at(1, 6)),
        ("B", "C", "2024-02-05", "2024-03-31", 50.0, "EUR", "Open", _at(2, 6)),
        (None, "C", "2024-02-05", "2024-02-06", 7.0, "EUR", "Open", _at(2, 29)),
    ], INVOICE))
    payments = _stored(spark.createDataFrame([
        ("P", "A", "2024-02-01", 30.0, "card", _at(2, 2)),
        ("P", "A", "2024-02-01", 90.0, "card", _at(2, 3)),
        ("Q", "B", "2024-03-01", 60.0, "card", _at(3, 31)),
        ("R", None, "2024-03-01", 7.0, "card", _at(3, 31)),
    ], PAYMENT))
    customers = spark.createDataFrame([("C",)], "customer_id string")
    days = history.month_ends(dt.date(2023, 12, 1), dt.date(2024, 4, 1))
    assert days[2] == dt.date(2024, 2, 29)
    found = {r.as_of.month: tuple(r)[1:] for r in history.positions(invoices, payments, customers, days).collect()}
    assert found == {
        12: (0, 0, 0, 0, 0, 0, 0),
        1: (1, 1, 0, 100, 0, 100, 0),
        2: (3, 3, 2, 157, 30, 127, 77),
        3: (3, 2, 2, 157, 90, 77, 77),
        4: (2, 1, 1, 57, 60, 7, 7),
    }


def test_one_edit_apart(spark):
    left = spark.createDataFrame([("x", t) for t in ("abcd", "a", "", "ééé", None)], "k string, a string")
    right = spark.createDataFrame([("x", t) for t in ("abcd", "acd", "abdc", "abxcd", "axcd", "éé", "b", "", "aa", None)] + [("y", "abcd")], "k string, b string")
    found = sorted((r.a, r.b) for r in join_one_edit_apart(left, right, "a", "b", on=["k"]).collect())
    assert found == [
        ("", ""), ("", "b"), ("a", ""), ("a", "aa"), ("a", "b"),
        ("abcd", "abcd"), ("abcd", "abxcd"), ("abcd", "acd"), ("abcd", "axcd"), ("ééé", "éé"),
    ]


def test_duplicate_customers_follow_links(spark):
    day = dt.date(2024, 1, 1)
    rows = [("3", "Ann Lee"), ("1", "ANNLE"), ("2", "anle"), ("4", "Bo"), ("5", None), (None, "Bo"), ("6", "b o"), ("7", "Annelies")]
    customers = spark.createDataFrame([(i, n, "IE", day) for i, n in rows] + [("8", "Bo", None, day)], "customer_id string, customer_name string, country string, onboarding_date date")
    found = {tuple(r)[:2] + (r.group_size,) for r in matching.duplicate_customers(customers).collect()}
    assert found == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 2), ("6", "4", 2)}


def test_curve_and_forecast(spark):
    rows = [("Low", True, 5, 1, 0), ("Low", True, 10, 1, 0), ("Low", False, 7, 2, 40), ("Low", False, 3, 1, 10), ("High", False, 9, 1, 5)]
    durations = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], "risk_rating string, is_paid boolean, duration int, n bigint, outstanding decimal(18,2)")
    curve = [tuple(r) for r in payment_times.payment_time_curves(durations).orderBy("day").collect()]
    assert curve == [("Low", 5, 4, 1, 0.75), ("Low", 10, 1, 1, 0.0)]
    forecast = {(r.risk_rating, r.week): r for r in payment_times.cash_forecast(durations, dt.date(2025, 12, 31), weeks=2).collect()}
    assert forecast["Low", 1].expected_amount == 40 + 10 and forecast["Low", 2].expected_amount == 0
    assert forecast["Low", 2].week_start == dt.date(2026, 1, 8) and forecast["Low", 2].open_amount == 50
    assert forecast["High", 1].expected_amount == 0


def test_one_edit_apart_lists_each_pair_once_and_sends_no_versions_whole(spark):
    # Made-up names with runs of equal characters, swapped neighbours and characters beyond the basic plane.
    words = ["", "a", "b", "aa", "ab", "ba", "aab", "aba", "baa", "aaa", "aaaa", "éa", "é", "🙂a", "a🙂", "🙂", "abab", "baba"]
    left = spark.createDataFrame([(1, w) for w in words], "k int, a string")
    found = join_one_edit_apart(left, left.withColumnRenamed("a", "b"), "a", "b", on=["k"])

    def near(a, b):
        shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
        return replaced or a in shorter or b in {a[:i] + a[i + 1 :] for i in range(len(a))}

    assert sorted((r.a, r.b) for r in found.collect()) == sorted((a, b) for a in words for b in words if near(a, b))
    # However small the tables, their versions are shuffled and not collected for a broadcast.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "_version" in line]
