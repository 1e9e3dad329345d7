"""Test that each job with an equivalent SQL query matches that query's result in DuckDB."""

import pytest

from tests.compare import assert_tables_equal, run_duckdb_query
from tilltrip.equivalent_sql import equivalent_sql

SQL_BY_JOB = equivalent_sql()
CASES = [
    (job, tables)
    for tables in ("medium_dir", "awkward_dir", "empty_dir")
    for job in SQL_BY_JOB
]
# The empty dataset has no labelled visits, so no model can be fitted.
CASES.remove(("run_all_stages", "empty_dir"))


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_equivalent_sql(request, result, job, tables):
    assert_tables_equal(
        result, run_duckdb_query(request.getfixturevalue(tables), SQL_BY_JOB[job])
    )
