"""Receivables analyses agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import analysis_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "receivables_cube": (jobs.receivables_cube, analysis_sql.RECEIVABLES_CUBE_SQL),
    "country_target_attainment": (jobs.country_target_attainment, analysis_sql.COUNTRY_TARGET_ATTAINMENT_SQL),
    "collection_effectiveness_index": (jobs.collection_effectiveness_index, analysis_sql.COLLECTION_EFFECTIVENESS_SQL),
    "invoice_version_history": (jobs.invoice_version_history, analysis_sql.INVOICE_VERSION_HISTORY_SQL),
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
