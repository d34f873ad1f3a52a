"""Dashboard, mart, close and transaction jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import close_sql, marts_sql, serving_sql, transactions_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "period_snapshot": (jobs.period_snapshot, serving_sql.PERIOD_SNAPSHOT_SQL),
    "customer_categories": (jobs.customer_categories, serving_sql.CUSTOMER_CATEGORIES_SQL),
    "bi_export": (jobs.bi_export, serving_sql.BI_EXPORT_SQL),
    "filter_domains": (jobs.filter_domains, serving_sql.FILTER_DOMAINS_SQL),
    "customer_drilldown": (jobs.customer_drilldown, serving_sql.CUSTOMER_DRILLDOWN_SQL),
    "top_outstanding_customers": (jobs.top_outstanding_customers, serving_sql.TOP_OUTSTANDING_CUSTOMERS_SQL),
    "executive_overview": (jobs.executive_overview, serving_sql.EXECUTIVE_OVERVIEW_SQL),
    "exception_counts": (jobs.exception_counts, serving_sql.EXCEPTION_COUNTS_SQL),
    "report_series": (jobs.report_series, serving_sql.REPORT_SERIES_SQL),
    "mart_invoice_controls": (jobs.mart_invoice_controls, marts_sql.MART_INVOICE_CONTROLS_SQL),
    "mart_reporting_base": (jobs.mart_reporting_base, marts_sql.MART_REPORTING_BASE_SQL),
    "mart_monthly_kpis": (jobs.mart_monthly_kpis, marts_sql.MART_MONTHLY_KPIS_SQL),
    "mart_exceptions": (jobs.mart_exceptions, marts_sql.MART_EXCEPTIONS_SQL),
    "mart_dashboard_export": (jobs.mart_dashboard_export, marts_sql.MART_DASHBOARD_EXPORT_SQL),
    "mart_outstanding_rank": (jobs.mart_outstanding_rank, marts_sql.MART_OUTSTANDING_RANK_SQL),
    "mart_operational_summary": (jobs.mart_operational_summary, marts_sql.MART_OPERATIONAL_SUMMARY_SQL),
    "close_input_errors": (jobs.close_input_errors, close_sql.CLOSE_INPUT_ERRORS_SQL),
    "close_variance": (jobs.close_variance, close_sql.CLOSE_VARIANCE_SQL),
    "close_issues": (jobs.close_issues, close_sql.CLOSE_ISSUES_SQL),
    "close_unit_scorecard": (jobs.close_unit_scorecard, close_sql.CLOSE_UNIT_SCORECARD_SQL),
    "close_control_summary": (jobs.close_control_summary, close_sql.CLOSE_CONTROL_SUMMARY_SQL),
    "close_issue_summary": (jobs.close_issue_summary, close_sql.CLOSE_ISSUE_SUMMARY_SQL),
    "close_audit_log": (jobs.close_audit_log, close_sql.CLOSE_AUDIT_LOG_SQL),
    "txn_quarantine": (jobs.txn_quarantine, transactions_sql.TXN_QUARANTINE_SQL),
    "txn_validation_counts": (jobs.txn_validation_counts, transactions_sql.TXN_VALIDATION_COUNTS_SQL),
    "txn_monthly_totals": (jobs.txn_monthly_totals, transactions_sql.TXN_MONTHLY_TOTALS_SQL),
    "txn_segment_totals": (jobs.txn_segment_totals, transactions_sql.TXN_SEGMENT_TOTALS_SQL),
    "txn_dimensions": (jobs.txn_dimensions, transactions_sql.TXN_DIMENSIONS_SQL),
    "txn_executive_summary": (jobs.txn_executive_summary, transactions_sql.TXN_EXECUTIVE_SUMMARY_SQL),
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
