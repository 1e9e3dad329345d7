"""Helpers for repartitioning and handling data skew."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.session import MAX_BROADCAST_ROWS

# Approximate maximum number of rows per task in a keyed aggregation.
MAX_TASK_ROWS = 400_000
# Approximate line count at which a visit is treated as a hot key and split across tasks.
HOT_VISIT_LINES = 20_000
MAX_HOT_VISITS = 10_000
_SAMPLED_LINES_PER_HOT_VISIT = 20
# A join key is salted once it exceeds both this fraction of a task's rows and this row count.
_HOT_KEY_TASK_FRACTION = 0.5
_MIN_HOT_KEY_ROWS = 100


def partition_by(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partitions with ``count``, an upper bound on the rows.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. A
    high-cardinality aggregation needs dozens of times that size in memory.
    """
    if count <= MAX_TASK_ROWS:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(count / MAX_TASK_ROWS)), *keys)


def aggregate_by_visit(
    lines: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    hot_lines: int = HOT_VISIT_LINES,
) -> DataFrame:
    """Apply chained aggregations that all group by ``visit_id``, in one shuffle where skew allows.

    Regular visits are repartitioned by visit once, and ``agg_fn`` reuses that partitioning. Hot
    visits, detected by sampling, are not repartitioned. For these, Spark runs a partial aggregation
    before each step and shuffles on that step's full grouping key, spreading them across all tasks.
    Both paths return the same rows, so sampling only affects performance.
    """
    sample = lines.select("visit_id").sample(
        min(_SAMPLED_LINES_PER_HOT_VISIT / hot_lines, 1.0), 0
    )
    hot_df = (
        sample.groupBy("visit_id")
        .count()
        .filter(F.col("count") >= _SAMPLED_LINES_PER_HOT_VISIT)
    )
    hot_ids = [
        row.visit_id for row in hot_df.orderBy("visit_id").head(MAX_HOT_VISITS + 1)
    ]
    if len(hot_ids) > MAX_HOT_VISITS:
        return agg_fn(lines)
    if not hot_ids:
        return agg_fn(partition_by(lines, lines.count(), "visit_id"))
    is_hot = F.col("visit_id").isin(hot_ids)
    regular_df = agg_fn(partition_by(lines.filter(~is_hot), lines.count(), "visit_id"))
    return regular_df.unionByName(agg_fn(lines.filter(is_hot)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` of any size, salting hot keys to mitigate skew.

    ``lookup`` must be unique on ``keys`` and have a ``uses`` column counting the matching ``rows``.
    Rows with a hot key are salted by a hash of ``salt_by``, and the lookup row is replicated for
    each salt. Only the hot keys are broadcast. Their number is bounded because each accounts for a
    minimum fraction of all rows.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = min(num_partitions / _HOT_KEY_TASK_FRACTION, MAX_BROADCAST_ROWS)
    total_rows = lookup.agg(F.sum("uses")).first()[0] or 0
    num_salts = F.ceil(
        F.col("uses") / max(total_rows / max_hot_keys, _MIN_HOT_KEY_ROWS)
    )
    hot_keys = lookup.filter(num_salts > 1).select(*keys, num_salts.alias("salts"))

    row_salt = F.coalesce(F.pmod(F.xxhash64(salt_by), "salts"), F.lit(0))
    salted_df = rows.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "salt", row_salt
    )
    lookup_salt = F.explode(F.sequence(F.lit(0), F.greatest(num_salts - 1, F.lit(0))))
    joined_df = salted_df.join(
        lookup.withColumn("salt", lookup_salt), [*keys, "salt"], how
    )
    return joined_df.drop("salt", "salts", "uses")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition input with fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, *rows.columns)
