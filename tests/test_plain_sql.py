"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows
from wardbook.catalog import discover_jobs
from wardbook.plans.plain_sql import load_query_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_query_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_reference_sql(spark, records, name):
    expected = records.sql(load_query_sql(JOBS_WITH_SQL[name]))
    result_df = JOBS_WITH_SQL[name](spark, records.path)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(awkward, name):
    assert awkward.sql(load_query_sql(JOBS_WITH_SQL[name])).num_rows > 0
