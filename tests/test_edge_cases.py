"""Exact results on small hand-built extracts.

The rows below are made up for the test.  They cover an overpaid invoice paid
in two parts, a repeated invoice id, an invalid first copy that also removes a
valid later copy, a cancelled invoice that still counts as overdue, an invoice
due on the cut-off date, an orphan invoice, a negative payment for an unknown
invoice and an overdue ratio of 0.30004 that needs review but rounds to 0.3.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from ledgerline import jobs

TS = pd.Timestamp("2025-06-01", tz="UTC")


def _write(folder: str, name: str, rows: list[dict], columns: list[str], extracted: bool = False) -> None:
    frame = pd.DataFrame(rows, columns=columns)
    if extracted:
        frame["extracted_at"] = [TS + pd.Timedelta(seconds=i) for i in range(len(frame))]
    frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")


@pytest.fixture(scope="module")
def folder() -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def customer(cid, risk, flag):
        return dict(customer_id=cid, customer_name=f"Name {cid}", country="Atlantis", industry="Retail",
                    company_size="Small", risk_rating=risk, account_manager="M. One",
                    onboarding_date="2020-01-01", active_flag=flag)

    _write(root, "customers", [
        customer("A", "High", "Y"), customer("B", "Low", "N"), customer("C", "Medium", "X"),
        customer("D", "Low", "Y"), customer("E", "Low", "Y"), customer("A", "Low", "N"),
    ], ["customer_id", "customer_name", "country", "industry", "company_size", "risk_rating",
        "account_manager", "onboarding_date", "active_flag"])

    def invoice(iid, cid, date, due, amount, status):
        return dict(invoice_id=iid, customer_id=cid, invoice_date=date, due_date=due,
                    invoice_amount=amount, currency="EUR", status=status)

    _write(root, "invoices", [
        invoice("I1", "A", "2025-01-10", "2025-02-09", 100.0, "Paid"),
        invoice("I2", "A", "2025-01-20", "2025-02-19", 300.0, "Open"),
        invoice("I1", "A", "2025-01-10", "2025-02-09", 105.0, "Paid"),
        invoice("I3", "B", "2025-03-01", "2025-03-31", 200.0, "Cancelled"),
        invoice("I4", "C", "2025-12-01", "2025-12-31", 50.0, "Open"),
        invoice("I5", "Z", "2025-03-05", "2025-04-04", 70.0, "Open"),
        invoice("I6", "A", "2025-03-06", "2025-04-05", -10.0, "Open"),
        invoice("I6", "A", "2025-03-06", "2025-04-05", 10.0, "Open"),
        invoice("I7", "E", "2025-03-10", "2025-04-09", 1000.0, "Open"),
    ], ["invoice_id", "customer_id", "invoice_date", "due_date", "invoice_amount", "currency", "status"],
        extracted=True)

    def payment(pid, iid, date, amount):
        return dict(payment_id=pid, invoice_id=iid, payment_date=date, payment_amount=amount,
                    payment_method="Wire")

    _write(root, "payments", [
        payment("Y1", "I1", "2025-01-20", 40.0), payment("Y2", "I1", "2025-02-15", 80.0),
        payment("Y3", "I2", "2025-01-30", 250.0), payment("Y4", "I7", "2025-03-20", 699.96),
        payment("Y5", "I9", "2025-05-01", -5.0),
    ], ["payment_id", "invoice_id", "payment_date", "payment_amount", "payment_method"], extracted=True)

    def contract(kid, cid, end, value, status):
        return dict(contract_id=kid, customer_id=cid, contract_start_date="2024-01-01", contract_end_date=end,
                    annual_contract_value=value, product_line="Core", contract_status=status)

    _write(root, "contracts", [
        contract("N1", "A", "2025-01-15", -1.0, "Expired"),
        contract("N2", "A", "2025-01-10", 500.0, "Expired"),
        contract("N3", "A", "2026-06-30", 900.0, "Active"),
    ], ["contract_id", "customer_id", "contract_start_date", "contract_end_date", "annual_contract_value",
        "product_line", "contract_status"])
    _write(root, "cases", [
        dict(case_id="S1", customer_id="A", case_date="2025-01-05", case_type="Claim", case_amount=10.0,
             case_status="Open"),
    ], ["case_id", "customer_id", "case_date", "case_type", "case_amount", "case_status"])
    _write(root, "monthly_targets", [
        dict(month="2025-01-01", country="Atlantis", product_line="Core", target_revenue=800.0,
             target_collection_rate=0.9),
    ], ["month", "country", "product_line", "target_revenue", "target_collection_rate"])

    def close(unit, actual, plan, owner):
        return dict(month="2025-01", business_unit=unit, actual_eur=actual, plan_eur=plan, owner=owner)

    _write(root, "close_input", [
        close("U1", "110", "100", "Ann"), close("U1", "1100.40", "1000", "Ann"), close("U2", "0", "200", "Bo"),
        close("U2", "170", "160", ""), close("U3", "50", "0.00", "Cy"),
    ], ["month", "business_unit", "actual_eur", "plan_eur", "owner"])
    return root


def _by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_monthly_summary(spark, folder):
    got = _by(jobs.monthly_summary_view(spark, folder).collect(), "reporting_month")
    assert sorted(got) == ["2025-01", "2025-03", "2025-12"]
    jan, mar, dec = got["2025-01"], got["2025-03"], got["2025-12"]
    assert (jan["total_customers"], jan["active_customers"]) == (1, 1)
    assert float(jan["total_revenue"]) == 400.0 and float(jan["collected_amount"]) == 370.0
    assert float(jan["outstanding_amount"]) == 50.0 and float(jan["overdue_amount"]) == 50.0
    assert jan["collection_rate"] == 0.925 and jan["avg_days_to_payment"] == 23.0
    assert jan["high_risk_customer_share"] == 2.0 and jan["mom_revenue_change"] == 0.0
    assert jan["target_achievement_rate"] == 0.5 and jan["open_cases"] == 1
    assert (mar["total_customers"], mar["active_customers"]) == (2, 1)
    assert float(mar["total_revenue"]) == 1200.0 and float(mar["collected_amount"]) == 699.96
    assert float(mar["overdue_amount"]) == 500.04 and mar["collection_rate"] == 0.5833
    assert mar["avg_days_to_payment"] == 10.0 and mar["mom_revenue_change"] == 2.0
    assert mar["target_revenue"] is None and mar["target_achievement_rate"] == 0.0
    assert float(dec["overdue_amount"]) == 0.0 and dec["avg_days_to_payment"] == 0.0
    assert dec["mom_revenue_change"] == -0.9583 and dec["active_customers"] == 0


def test_exception_rules_and_log(spark, folder):
    counts = [
        jobs.exc_duplicate_invoice, jobs.exc_missing_customer, jobs.exc_negative_invoice,
        jobs.exc_negative_payment, jobs.exc_unpaid_invoice, jobs.exc_overdue_invoice, jobs.exc_late_payment,
        jobs.exc_high_overdue_ratio, jobs.exc_inactive_open_invoice, jobs.exc_expired_contract,
    ]
    assert [fn(spark, folder).count() for fn in counts] == [4, 1, 1, 1, 2, 3, 1, 1, 2, 2]
    negative = jobs.exc_negative_payment(spark, folder).first()
    assert negative["customer_id"] == "Unknown" and negative["reporting_month"] == "2025-05"
    log = jobs.exception_report(spark, folder).collect()
    assert sorted(r["exception_id"] for r in log) == [f"EXC{n:05d}" for n in range(1, 19)]
    first = min(log, key=lambda r: r["exception_id"])
    assert first["exception_type"] == "Duplicate invoice ID" and "I1" in first["description"]


def test_flagged_customers_and_categories(spark, folder):
    export = _by(jobs.bi_export(spark, folder).collect(), "customer_id")
    expected = {
        "A": (0.125, "Review exceptions", "Watchlist"),
        "B": (1.0, "Review inactive account", "High Overdue"),
        "C": (0.0, "Review inactive account", "No Overdue"),
        "D": (0.0, "Ready", "No Overdue"),
        "E": (0.3, "Review overdue exposure", "Watchlist"),
    }
    assert {k: (v["overdue_ratio"], v["reporting_status"], v["overdue_category"]) for k, v in export.items()} == expected
    assert export["A"]["risk_category"] == "High Risk" and export["A"]["active_contracts"] == 1
    assert float(export["A"]["contract_value"]) == 1400.0
    assert {v["reporting_month"] for v in export.values()} == {"2025-12"}


def test_close(spark, folder):
    report = jobs.close_variance(spark, folder).collect()
    pct = [(r["business_unit"], float(r["actual_eur"]), r["variance_pct"], r["status"], r["action"]) for r in report]
    assert sorted(pct) == sorted([
        ("U1", 110.0, 0.1, "ok", "Ready for reporting"),
        ("U1", 1100.40, 0.1, "review", "Owner follow-up required"),
        ("U2", 0.0, -1.0, "review", "Owner follow-up required"),
        ("U2", 170.0, 0.062, "ok", "Owner follow-up required"),
        ("U3", 50.0, None, "ok", "Ready for reporting"),
    ])
    issues = sorted((r["business_unit"], r["severity"], r["issue"]) for r in jobs.close_issues(spark, folder).collect())
    assert issues == [("U2", "high", "Actual value is zero"), ("U2", "high", "Missing owner"),
                      ("U3", "critical", "Plan value is zero")]
    summary = jobs.monthly_close_report(spark, folder).first()
    assert (float(summary["actual_eur"]), float(summary["plan_eur"]), float(summary["variance_eur"])) == (
        1430.40, 1460.0, -29.60)
    assert (summary["variance_pct"], summary["review_items"], summary["quality_issues"]) == (-0.02, 2, 3)
    assert summary["report_status"] == "blocked"


def test_close_stops_on_unparseable_amount(spark, tmp_path):
    # A made-up close sheet with an amount written with a thousands separator.
    pd.DataFrame([dict(month="2025-01", business_unit="U9", actual_eur="1,250.00", plan_eur="100", owner="Di")]
                 ).to_parquet(tmp_path / "close_input.parquet", index=False)
    errors = jobs.close_input_errors(spark, str(tmp_path)).collect()
    assert [(e["business_unit"], e["field"], e["value"]) for e in errors] == [("U9", "actual_eur", "1,250.00")]
    with pytest.raises(ValueError, match="U9"):
        jobs.monthly_close_report(spark, str(tmp_path))


def test_payment_dates_and_cutoff_flags(spark, folder):
    status = _by(jobs.invoice_payment_status(spark, folder).collect(), "invoice_id")
    assert sorted(status) == ["I1", "I2", "I3", "I4", "I7"]
    assert float(status["I1"]["collected_amount"]) == 120.0 and status["I1"]["is_paid"]
    assert status["I1"]["payment_date"] == dt.date(2025, 2, 15) and status["I1"]["paid_after_due_date"]
    assert status["I3"]["is_overdue"] and not status["I4"]["is_overdue"]
    assert status["I4"]["paid_after_due_date"] is False and status["I4"]["days_to_payment"] is None
