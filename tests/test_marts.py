"""Reporting marts and dashboard views on a case worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import marts, serving
from ledgerline.plans.kpis import CUSTOMER_REPORT_COLUMNS
from ledgerline.policy import DEFAULT_POLICY
from ledgerline.sources import RAW_COLUMNS, typed

JAN, FEB, APR, DEC = (dt.date(2025, m, 1) for m in (1, 2, 4, 12))
ROWS = {
    "customers": [
        ("A", "Ann", "IE", "IT", "S", "High", "M", "2020-01-01", "Y"),
        ("B", "Bo", "FR", "IT", "S", "Low", "M", "2020-01-01", "N"),
    ],
    "invoices": [
        ("1", "A", "2025-01-05", "2025-02-05", 100.0, "EUR", "Open", None),
        ("2", "A", "2025-01-20", "2026-01-20", 50.0, "EUR", "Open", None),
        ("3", "B", "2025-02-01", "2025-03-01", 200.0, "EUR", "Paid", None),
        ("4", "Z", "2025-02-01", "2025-03-01", 1.0, "EUR", "Open", None),
        ("5", "B", "2025-02-01", "2025-01-01", 1.0, "EUR", "Open", None),
        ("5", "B", "2025-02-02", "2025-02-02", -5.0, "EUR", "Open", None),
        (None, "B", "2025-04-10", "2025-05-10", 10.0, "EUR", "other", None),
    ],
    "payments": [
        ("p", "1", "2025-03-01", 40.0, "card", None),
        ("q", "1", "2025-04-01", -9.0, "card", None),
        ("r", "3", "2025-03-01", 250.0, "card", None),
        ("s", None, "2025-03-01", 10.0, "card", None),
    ],
    "cases": [
        ("a", "A", "2025-01-01", "T", 5.0, "Open"),
        ("b", "Z", "2025-01-31", "T", 1.0, "In Review"),
        ("c", "A", "2025-01-31", "T", 2.0, "Closed"),
    ],
    "monthly_targets": [("2025-01-01", "IE", "P", 100.0, 0.5), ("2025-01-01", "FR", "P", 200.0, 0.5)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: typed(spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[name])), name)
        for name, rows in ROWS.items()
    }


@pytest.fixture(scope="module")
def base(tables):
    return marts.reporting_base(tables["invoices"], tables["payments"], tables["customers"], DEFAULT_POLICY.as_of)


def _rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_invoice_controls(tables):
    assert _rows(marts.invoice_controls(tables["invoices"], tables["customers"])) == [("invoices", 7, 1, 1, 1, 2, 1)]


def test_reporting_base(base):
    amounts = base.select("invoice_id", "reporting_month", "collected_amount", "outstanding_amount", "overdue_amount", "latest_payment_date")
    assert set(_rows(amounts)) == {
        ("1", JAN, 40, 60, 60, dt.date(2025, 3, 1)),
        ("2", JAN, 0, 50, 0, None),
        ("3", FEB, 250, 0, 0, dt.date(2025, 3, 1)),
        (None, APR, 0, 10, 10, None),
    }


def test_monthly_kpis_and_operations(tables, base):
    kpis = marts.monthly_kpis(base, tables["monthly_targets"])
    assert sorted(_rows(kpis)) == [
        (JAN, 1, 150, 40, 110, 60, 0.2667, 0.4, 1.0, 300, 0.5, None),
        (FEB, 1, 200, 250, 0, 0, 1.25, 0.0, 0.0, None, None, 0.3333),
        (APR, 1, 10, 0, 10, 10, 0.0, 1.0, 0.0, None, None, -0.95),
    ]
    summary = marts.operational_summary(base, kpis, tables["cases"])
    found = summary.select("reporting_month", "open_cases", "closed_cases", "case_amount", "high_risk_overdue_exposure", "top_10_outstanding_customers")
    assert sorted(_rows(found)) == [(JAN, 2, 1, 8, 60, 2), (FEB, None, None, None, 60, 2), (APR, None, None, None, 60, 2)]


def test_exceptions_are_numbered_by_severity_text(base):
    found = marts.exceptions(base).select("exception_id", "reporting_month", "customer_id", "exception_type", "severity")
    assert sorted(_rows(found)) == [
        (1, JAN, "A", "Invoice without payment", "Medium"),
        (2, APR, "B", "Invoice without payment", "Medium"),
        (3, JAN, "A", "Overdue invoice", "High"),
        (4, DEC, "A", "High overdue ratio", "High"),
        (5, APR, "B", "Overdue invoice", "High"),
    ]


def test_dashboard_export_repeats_the_latest_month(tables, base):
    export = marts.dashboard_export(base, marts.monthly_kpis(base, tables["monthly_targets"]))
    found = export.select(
        "customer_id", "total_invoice_amount", "outstanding_amount", F.round("overdue_ratio", 4), "reporting_status",
        "risk_category", "reporting_month", "total_revenue", "overdue_rate", "target_revenue",
    )
    assert sorted(_rows(found)) == [
        ("A", 150, 110, 0.4, "High Overdue", "High Risk", APR, 10, 1.0, None),
        ("B", 210, 10, 0.0476, "Outstanding", "Low Risk", APR, 10, 1.0, None),
    ]


@pytest.fixture(scope="module")
def report(spark):
    rows = [("1", "IE", "IT", "High", 5, 3), ("2", "IE", "Retail", "Low", 9, 9), ("3", "FR", "IT", "High", 5, 4), ("4", None, "IT", "High", 99, 50)]
    known = spark.createDataFrame(rows, "customer_id string, country string, industry string, risk_rating string, outstanding int, overdue int")
    known = known.withColumns({
        "outstanding_amount": F.col("outstanding").cast("decimal(18,2)"), "overdue_amount": F.col("overdue").cast("decimal(18,2)"),
    })
    return known.select(*[F.col(c) if c in known.columns else F.lit(None).cast("string").alias(c) for c in CUSTOMER_REPORT_COLUMNS])


def test_drilldown_and_top_customers(report):
    def ids(**lists):
        return sorted(r.customer_id for r in serving.customer_drilldown(report, **lists).collect())

    # Customers without a country match no choice of countries, not even all of them.
    assert ids() == ["1", "2", "3"]
    assert ids(countries=["IE"], risk_ratings=["High", "Low"]) == ["1", "2"]
    assert ids(industries=[]) == []
    top = serving.top_outstanding_customers(serving.customer_drilldown(report), 2)
    assert sorted(_rows(top.select("rank", "customer_id", "outstanding_amount"))) == [(1, "2", 9), (2, "1", 5)]


def test_dashboard_figures(spark, report):
    summary = spark.createDataFrame([("2025-01",), ("2025-02",)], "reporting_month string").withColumns(
        {c: F.lit(i + 1) for i, c in enumerate(dict.fromkeys([
            "total_revenue", "collection_rate", "outstanding_amount", "overdue_amount", "active_customers", *serving.MONTHLY_SERIES_METRICS,
        ]))}
    )
    domains = set(_rows(serving.filter_domains(summary, report)))
    assert domains == {
        ("month", "2025-01"), ("month", "2025-02"), ("country", "IE"), ("country", "FR"),
        ("industry", "IT"), ("industry", "Retail"), ("risk_rating", "High"), ("risk_rating", "Low"),
    }
    overview = serving.executive_overview(summary.limit(1), serving.customer_drilldown(report))
    assert _rows(overview) == [("2025-01", 1, 2, 3, 4, 5, 7)]
    log = spark.createDataFrame([("High", "x"), ("High", "y"), ("Low", "y"), ("Low", "z")], "severity string, exception_type string")
    assert set(_rows(serving.exception_counts(log, 2))) == {
        ("severity", "High", 2), ("severity", "Low", 2), ("exception_type", "y", 2), ("exception_type", "x", 1),
    }
    checks = spark.createDataFrame([("c", "t", 3)], "check_name string, table_name string, failed_records long")
    series = _rows(serving.report_series(summary, checks))
    assert len(series) == 2 * len(serving.MONTHLY_SERIES_METRICS) + 1
    assert ("quality", "c|t", "failed_records", 3.0) in series and ("monthly", "2025-02", "total_revenue", 1.0) in series
