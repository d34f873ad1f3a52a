"""Cleaning, reconciliation and KPI jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import cleaning_sql, kpis_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "dedupe_keep_first": (jobs.dedupe_keep_first, cleaning_sql.FIRST_INVOICE_ROWS_SQL),
    "clean_customers": (jobs.clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    "clean_contracts": (jobs.clean_contracts, cleaning_sql.CLEAN_CONTRACTS_SQL),
    "clean_invoices": (jobs.clean_invoices, cleaning_sql.CLEAN_INVOICES_SQL),
    "clean_payments": (jobs.clean_payments, cleaning_sql.CLEAN_PAYMENTS_SQL),
    "clean_cases": (jobs.clean_cases, cleaning_sql.CLEAN_CASES_SQL),
    "invoice_payment_status": (jobs.invoice_payment_status, cleaning_sql.INVOICE_PAYMENT_STATUS_SQL),
    "monthly_receivables": (jobs.monthly_receivables, kpis_sql.MONTHLY_RECEIVABLES_SQL),
    "monthly_cases": (jobs.monthly_cases, kpis_sql.MONTHLY_CASES_SQL),
    "monthly_target_totals": (jobs.monthly_target_totals, kpis_sql.MONTHLY_TARGET_TOTALS_SQL),
    "period_change": (jobs.period_change, kpis_sql.PERIOD_CHANGE_SQL),
    "monthly_summary": (jobs.monthly_summary, kpis_sql.MONTHLY_SUMMARY_SQL),
    "customer_receivables": (jobs.customer_receivables, kpis_sql.CUSTOMER_RECEIVABLES_SQL),
    "customer_contracts": (jobs.customer_contracts, kpis_sql.CUSTOMER_CONTRACTS_SQL),
    "customer_open_cases": (jobs.customer_open_cases, kpis_sql.CUSTOMER_OPEN_CASES_SQL),
    "customer_report": (jobs.customer_report, kpis_sql.CUSTOMER_REPORT_SQL),
    "receivables_ageing": (jobs.receivables_ageing, kpis_sql.RECEIVABLES_AGEING_SQL),
}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = duck(folder).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


def test_ageing_buckets_add_up_to_outstanding(spark, sf001):
    for row in jobs.receivables_ageing(spark, sf001).collect():
        parts = row["not_due"] + row["days_1_30"] + row["days_31_60"] + row["days_61_90"] + row["days_over_90"]
        assert parts == row["outstanding_amount"]
