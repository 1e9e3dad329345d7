"""Exact row numbering and ranking without sorting a whole table or group in a single task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.session import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the index within a partition.
ROW_BITS = 33
# Reduction factor of a top-N round: the approximate number of rows ranked per row retained.
_ROWS_PER_TOP_ROW = 16


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)


def with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based global row number, ``position``, ordered by the unique key ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    cumulative partition sizes. The partitions are materialized first because recomputing them
    could produce different range boundaries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range": F.spark_partition_id(), "position": row_index_in_partition()}
        )
    )
    sizes = dict(sorted_df.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = literal_array(offsets, "bigint")[F.col("range")]
    return sorted_df.withColumn("position", F.col("position") + offset).drop("range")


def with_ordinal(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a one-based report row number, ``ordinal``, ordered by the unique key ``order_by``."""
    indexed_df = with_position(df, *order_by)
    return indexed_df.withColumn("ordinal", (F.col("position") + 1).cast("int")).drop(
        "position"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank``.

    ``df`` should be materialized, and ``order_by`` must have no ties. Large groups are hashed into
    buckets, and only the top rows of each bucket advance to the next round. This bounds each
    window partition to roughly a fixed multiple of ``limit`` rows.
    """
    max_group_size = df.groupBy(group_col).count().agg(F.max("count")).first()[0] or 0
    num_buckets = max_group_size // (limit * _ROWS_PER_TOP_ROW) + 1
    columns = df.columns
    while True:
        bucket = F.pmod(F.xxhash64(F.lit(num_buckets), *columns), F.lit(num_buckets))
        rank = F.row_number().over(
            Window.partitionBy(group_col, bucket).orderBy(*order_by)
        )
        df = df.select(*columns, rank.alias("rank")).filter(F.col("rank") <= limit)
        if num_buckets == 1:
            return df
        num_buckets = num_buckets // _ROWS_PER_TOP_ROW + 1
