"""High-cardinality aggregations scale by adding partitions, keeping rows per task bounded."""

import re

import pytest

from tests.compare import get_query_plan, collect_sorted_rows, assert_rows_equal
from tests.tables import make_scan_dataframes
from tilltrip.operators import partitioning
from tilltrip.operators.cleaning import aggregate_clean_visits, union_train_test
from tilltrip.operators.visits import summarise_visits
from tilltrip.plans.incremental import open_unit_table


def get_shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", get_query_plan(df))
    ]


def test_keyed_table_is_repartitioned_by_size_before_aggregation(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 100)
    table = open_unit_table(spark, str(tmp_path))
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    batch = [
        (visit, None if visit % 2 else "DAIRY", 1, visit)
        for visit in range(50 * num_tasks)
    ]
    for batch_name in ("first", "second"):
        table.merge(spark.createDataFrame(batch, table.schema), batch_name)
    merged_df = table.read()
    assert get_shuffle_partition_counts(merged_df) == [num_tasks]
    assert get_query_plan(merged_df).index("hashpartitioning") < get_query_plan(
        merged_df
    ).index("partial_sum")
    assert_rows_equal(
        merged_df,
        [(visit, department, 2, 2 * visit) for visit, department, _, _ in batch],
    )


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_visit_aggregation_bounds_rows_per_task(spark, monkeypatch, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    train_rows = [
        (8, n // 4, "Friday", n, 1, "DAIRY", n % 3) for n in range(100 * num_tasks)
    ]
    lines_df = union_train_test(*make_scan_dataframes(spark, train_rows, []))
    expected = collect_sorted_rows(aggregate_clean_visits(lines_df, summarise_visits))
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 100)
    summaries_df = aggregate_clean_visits(lines_df, summarise_visits)
    assert get_shuffle_partition_counts(summaries_df) == [num_tasks]
    assert collect_sorted_rows(summaries_df) == expected
