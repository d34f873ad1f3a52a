"""Publishing jobs return the row counts their DuckDB statements state."""

from __future__ import annotations

import pytest

from ledgerline import jobs, jobs_sql
from ledgerline.plans import exceptions_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "load_raw_extracts": (jobs.load_raw_extracts, jobs_sql.LOAD_RAW_EXTRACTS_SQL),
    "publish_clean_tables": (jobs.publish_clean_tables, jobs_sql.PUBLISH_CLEAN_TABLES_SQL),
    "kpi_stage_refresh": (jobs.kpi_stage_refresh, jobs_sql.KPI_STAGE_REFRESH_SQL),
    "exception_stage_refresh": (jobs.exception_stage_refresh, jobs_sql.EXCEPTION_STAGE_REFRESH_SQL),
    "receivables_reporting_pack": (jobs.receivables_reporting_pack, jobs_sql.RECEIVABLES_REPORTING_PACK_SQL),
    "transaction_validation_run": (jobs.transaction_validation_run, jobs_sql.TRANSACTION_VALIDATION_RUN_SQL),
    "sql_marts_refresh": (jobs.sql_marts_refresh, jobs_sql.SQL_MARTS_REFRESH_SQL),
    "publish_report_csv": (jobs.publish_report_csv, exceptions_sql.EXCEPTION_REPORT_SQL),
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


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_stage_refresh_publishes_the_same_log_and_customers(spark, request, folder_fixture):
    from ledgerline.sources import table_path

    folder = request.getfixturevalue(folder_fixture)
    jobs.exception_stage_refresh(spark, folder)
    staged_log = spark.read.parquet(table_path(spark, "exception_report", folder))
    direct_log = jobs.Run(spark, folder).exception_log().select(*staged_log.columns)
    assert staged_log.count() == direct_log.count()
    assert staged_log.exceptAll(direct_log).count() == 0
    staged_customers = spark.read.parquet(table_path(spark, "customer_report", folder))
    direct_customers = jobs.Run(spark, folder).flagged_customers().select(*staged_customers.columns)
    assert staged_customers.exceptAll(direct_customers).count() == 0
    assert direct_customers.exceptAll(staged_customers).count() == 0
