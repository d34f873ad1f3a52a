"""The quality report on extracts whose faults are counted by hand."""

from __future__ import annotations

from ledgerline.plans import quality
from ledgerline.sources import EXPECTED_COLUMNS, RAW_COLUMNS

NAN = float("nan")
ROWS = {
    "customers": [
        ("C1", "Ann", "IE", "IT", "S", "Low", "M", "2020-01-01", "Y"),
        ("C1", "Ann", "", "IT", "S", "Low", "M", "2020-01-01", "N"),
        ("NA", "Bo", "IE", "IT", "S", "High", "M", "2020-01-01", "x"),
        (None, "Cy", "IE", "IT", "S", None, "M", "2020-01-01", "Y"),
    ],
    "invoices": [
        ("I1", "C1", "2024-01-10", "2024-01-09", 5.0, "EUR", "Open"),
        ("I2", "C9", "2024-01-10", "2024-02-10", -1.0, "EUR", "Paid"),
        # An impossible date is there, and cannot be compared.
        ("I3", None, "2024-13-01", "2024-01-01", 5.0, "EUR", "open"),
        ("I4", "C1", "2024-01-10", "2024-01-10", NAN, "EUR", None),
    ],
    "payments": [
        ("P1", "I1", "2023-12-31", 1.0, "card"),
        ("P2", "I1", "2024-01-01", -2.0, "card"),
        ("P2", "I9", "2026-12-31", 3.0, "card"),
        ("P3", "", "2027-01-01", 4.0, "card"),
    ],
    "contracts": [
        ("K1", "C1", "2024-01-01", "2024-12-31", 1.0, "P", "Active"),
        ("K2", "C8", "2024-01-01", None, 1.0, "P", "Active"),
    ],
    "cases": [("S1", "C1", "2024-01-01", "T", 1.0, "Open")],
    "monthly_targets": [
        ("2024-01-01", "IE", "P", -1.0, 0.0),
        ("2024-01-01", "IE", "P", 1.0, 1.0),
        ("2024-01-01", "IE", "P", 1.0, 1.01),
        ("2024-01-01", "IE", "P", 1.0, None),
    ],
}
# (records, failed) of every check that finds something.
FAULTS = {
    ("critical_fields_not_null", "customers"): (4, 3),
    ("no_duplicate_customer_id", "customers"): (4, 4),
    ("valid_active_flag", "customers"): (4, 1),
    ("critical_fields_not_null", "invoices"): (4, 2),
    ("invoice_amount_non_negative", "invoices"): (4, 1),
    ("due_date_after_invoice_date", "invoices"): (4, 1),
    ("valid_invoice_status", "invoices"): (4, 2),
    ("invoice_customer_exists", "invoices"): (4, 1),
    ("critical_fields_not_null", "payments"): (4, 1),
    ("no_duplicate_payment_id", "payments"): (4, 2),
    ("payment_amount_non_negative", "payments"): (4, 1),
    ("payment_date_reasonable", "payments"): (4, 2),
    ("payment_invoice_exists", "payments"): (4, 2),
    # The contracts come without their status.
    ("required_columns_exist", "contracts"): (7, 1),
    ("critical_fields_not_null", "contracts"): (2, 1),
    ("valid_contract_status", "contracts"): (2, 2),
    ("contract_customer_exists", "contracts"): (2, 1),
    ("target_revenue_non_negative", "monthly_targets"): (4, 1),
    ("target_collection_rate_valid", "monthly_targets"): (4, 2),
}


def _tables(spark, rows):
    types = {name: ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[name] if c in EXPECTED_COLUMNS[name]) for name in rows}
    return {name: spark.createDataFrame(rows[name], types[name]) for name in rows}


def test_every_fault_is_counted(spark):
    tables = _tables(spark, ROWS)
    tables["contracts"] = tables["contracts"].drop("contract_status")
    report = quality.quality_report(spark, tables).collect()
    assert len(report) == 30
    assert {(r.check_name, r.table_name): (r.records_checked, r.failed_records) for r in report if r.status == "FAIL"} == FAULTS
    assert all(r.failure_rate == round(r.failed_records / r.records_checked, 4) for r in report)
    assert {r.severity for r in report if r.check_name.startswith("no_duplicate")} == {"Critical"}


def test_empty_extracts_pass(spark):
    report = quality.quality_report(spark, _tables(spark, dict.fromkeys(ROWS, []))).collect()
    assert {(r.status, r.failed_records, r.failure_rate) for r in report} == {("PASS", 0, 0.0)}


def test_own_condition(spark):
    invoices = _tables(spark, ROWS)["invoices"]
    found = quality.predicate_check(invoices, "large", "invoices", "Low", "invoice_amount > 4 AND status = 'Open'").collect()
    assert [tuple(r) for r in found] == [("large", "invoices", "FAIL", 4, 1, 0.25, "Low")]
