"""Test approximate aggregations against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, run_duckdb_query
from tilltrip.catalog import JOBS
from tilltrip.equivalent_sql import with_shared_definitions
from tilltrip.operators.estimates import department_cardinalities
from tilltrip.operators.folds import with_hashed_fold


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_cardinalities_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT department, count(*),
            count(DISTINCT visit_id), count(DISTINCT item_id), count(DISTINCT fineline)
        FROM raw_lines WHERE department IS NOT NULL GROUP BY department ORDER BY department"""
    exact_rows = run_duckdb_query(data_dir, with_shared_definitions(sql)).to_pylist()
    approx_rows = sorted(
        JOBS["approx_department_cardinalities"](spark, data_dir).collect()
    )
    for actual, expected in zip(
        approx_rows, (tuple(row.values()) for row in exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_large_cardinalities_are_invariant_to_duplicates_order_and_partitioning(spark):
    columns = dict.fromkeys(["visit_id", "item_id", "fineline"], F.col("id"))
    lines_df = spark.range(200_000, numPartitions=1).withColumns(
        {**columns, "department": F.lit("A")}
    )
    (baseline,) = collect_sorted_rows(department_cardinalities(lines_df))
    (duplicated,) = collect_sorted_rows(
        department_cardinalities(lines_df.union(lines_df).repartition(5))
    )
    assert baseline[2:] == duplicated[2:] == pytest.approx([200_000] * 3, rel=0.05)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT label, list(visit_units::BIGINT) FROM labelled_visits GROUP BY label"
    sizes_by_type = dict(
        zip(
            *run_duckdb_query(data_dir, with_shared_definitions(sql))
            .to_pydict()
            .values()
        )
    )
    rows = JOBS["approx_basket_size_quantiles"](spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (t, p) for t in sizes_by_type for p in (25, 50, 75, 90, 99)
    }
    for trip_type, percentile, visits, units in rows:
        sizes = np.array(sizes_by_type[trip_type])
        rank = visits * percentile / 100
        tolerance = 0.005 * visits + 1
        assert visits == len(sizes) and units in sizes
        assert (sizes < units).sum() <= rank + tolerance and (
            sizes <= units
        ).sum() >= rank - tolerance


def test_hashed_folds_are_balanced_and_stable_for_strided_ids(spark):
    visits_df = spark.range(0, 27_000, 3).toDF("visit_id")
    folds = dict(with_hashed_fold(visits_df).collect())
    assert np.abs(np.bincount(list(folds.values())) - 3000).max() <= 1 + 2.5 * 9000**0.5
    subset_folds = dict(
        with_hashed_fold(visits_df.filter("visit_id > 20000")).collect()
    )
    assert subset_folds.items() < folds.items()
