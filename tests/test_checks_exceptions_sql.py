"""Quality checks, exception rules, the exception log and flagged customers agree with DuckDB."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import exceptions_sql, quality_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "check_required_columns": (jobs.check_required_columns, quality_sql.REQUIRED_COLUMNS_SQL),
    "check_not_null": (jobs.check_not_null, quality_sql.NOT_NULL_SQL),
    "check_unique_key": (jobs.check_unique_key, quality_sql.UNIQUE_KEY_SQL),
    "check_predicate": (jobs.check_predicate, quality_sql.PREDICATE_SQL),
    "check_foreign_key": (jobs.check_foreign_key, quality_sql.FOREIGN_KEY_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality_sql.ACCEPTED_VALUES_SQL),
    "check_non_negative": (jobs.check_non_negative, quality_sql.NON_NEGATIVE_SQL),
    "check_date_order": (jobs.check_date_order, quality_sql.DATE_ORDER_SQL),
    "check_date_window": (jobs.check_date_window, quality_sql.DATE_WINDOW_SQL),
    "check_value_range": (jobs.check_value_range, quality_sql.VALUE_RANGE_SQL),
    "quality_report": (jobs.quality_report, quality_sql.QUALITY_REPORT_SQL),
    "exc_duplicate_invoice": (jobs.exc_duplicate_invoice, exceptions_sql.EXC_DUPLICATE_INVOICE_SQL),
    "exc_missing_customer": (jobs.exc_missing_customer, exceptions_sql.EXC_MISSING_CUSTOMER_SQL),
    "exc_negative_invoice": (jobs.exc_negative_invoice, exceptions_sql.EXC_NEGATIVE_INVOICE_SQL),
    "exc_negative_payment": (jobs.exc_negative_payment, exceptions_sql.EXC_NEGATIVE_PAYMENT_SQL),
    "exc_unpaid_invoice": (jobs.exc_unpaid_invoice, exceptions_sql.EXC_UNPAID_INVOICE_SQL),
    "exc_overdue_invoice": (jobs.exc_overdue_invoice, exceptions_sql.EXC_OVERDUE_INVOICE_SQL),
    "exc_late_payment": (jobs.exc_late_payment, exceptions_sql.EXC_LATE_PAYMENT_SQL),
    "exc_high_overdue_ratio": (jobs.exc_high_overdue_ratio, exceptions_sql.EXC_HIGH_OVERDUE_RATIO_SQL),
    "exc_inactive_open_invoice": (jobs.exc_inactive_open_invoice, exceptions_sql.EXC_INACTIVE_OPEN_INVOICE_SQL),
    "exc_expired_contract": (jobs.exc_expired_contract, exceptions_sql.EXC_EXPIRED_CONTRACT_SQL),
    "exception_report": (jobs.exception_report, exceptions_sql.EXCEPTION_REPORT_SQL),
    "flag_customers": (jobs.flag_customers, exceptions_sql.FLAG_CUSTOMERS_SQL),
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
