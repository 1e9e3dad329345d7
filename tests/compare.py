"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import csv

import duckdb
import pytest

from tilltrip.schemas import TABLE_SCHEMAS
from tilltrip.sources.tables import get_table_path


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted by ``repr`` so that nulls are sortable."""
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rows_equal(df, expected):
    assert collect_sorted_rows(df) == sorted(expected, key=repr)


def read_csv_folder(directory):
    """Read CSV part files without Spark and return their common header and all rows."""
    headers, rows = set(), []
    for part_path in directory.glob("part-*"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def run_duckdb_query(data_dir, sql):
    """Run a statement in DuckDB over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, with a 1e-9 float tolerance."""

    def is_floating(value):
        return type(value) is float or (
            type(value) is list and {*map(type, value)} == {float}
        )

    def sort_key(row):
        return repr(
            [
                getattr(v, "timestamp", lambda v=v: v)()
                for v in row
                if not is_floating(v)
            ]
        )

    def sort_rows(table):
        return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)

    def with_tolerance(row):
        return [
            pytest.approx(v, rel=1e-9, abs=1e-9) if is_floating(v) else v for v in row
        ]

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == with_tolerance(expected_row)


def get_query_plan(df):
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
