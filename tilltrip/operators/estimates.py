"""Cheap one-pass summaries for sizing a run before it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.functions.scans import bought_units
from tilltrip.operators.cleaning import aggregate_clean_visits
from tilltrip.operators.visits import labelled_visits
from tilltrip.session import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# Maximum rank error of a quantile, as a fraction of the class's visits.
QUANTILE_RANK_ERROR = 0.001
PERCENTS = (25, 50, 75, 90, 99)
# An item is a heavy hitter if it appears on at least one in this many lines.
HEAVY_HITTER_ONE_IN = 1_000


def department_cardinalities(lines: DataFrame) -> DataFrame:
    """Count lines and estimate the distinct visits, items and finelines per department."""
    return (
        lines.filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count("*").alias("line_count"),
            _estimate_distinct("visit_id").alias("visit_count"),
            _estimate_distinct("item_id").alias("item_count"),
            _estimate_distinct("fineline").alias("fineline_count"),
        )
    )


def _estimate_distinct(column: str) -> Column:
    # An unmerged sketch's estimate depends on input order. Merging the sketch with itself makes
    # the estimate depend only on the set of values.
    sketch = F.hll_sketch_agg(column, SKETCH_PRECISION)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def basket_size_quantiles(
    train: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of cleaned units per visit, for each trip type."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("units", fractions, round(1 / QUANTILE_RANK_ERROR))
    pairs = F.arrays_zip(literal_array(percents, "int"), "quantiles")
    basket_size = F.sum(bought_units()).alias("units")
    return (
        aggregate_clean_visits(
            train, lambda deduped: labelled_visits(deduped, basket_size)
        )
        .groupBy("trip_type")
        .agg(F.count("*").alias("visits"), quantiles.alias("quantiles"))
        .select("trip_type", "visits", F.inline(pairs).alias("percent", "units"))
        .select("trip_type", "percent", "visits", "units")
    )


def find_heavy_hitters(
    lines: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the items on at least ``1 / one_in`` of the lines with a non-null ``item_id``.

    Counting per item scans one column once and combines map-side before the shuffle. That is cheap
    enough without a sketch, so the counts are exact.
    """
    counts = materialize(
        lines.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count("*").alias("line_count"))
    )
    return counts.withColumn(
        "total_lines", counts.select(F.sum("line_count")).scalar()
    ).filter(F.col("line_count") * one_in >= F.col("total_lines"))
