"""Per-visit labels, purchases and summaries.

Each aggregation buffer holds only a few numbers or a set of categories, so even very large visits
are reduced by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.scans import (
    bought_units,
    first_non_null_in_visit,
    is_from_train,
    returned_units,
)
from tilltrip.operators.ordering import with_position
from tilltrip.schemas import CLASS_COLUMN_PREFIX


def labelled_visits(train: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``visit_id``, ``trip_type`` and any extra aggregates for each labelled visit."""
    visits = train.groupBy("visit_id").agg(
        first_non_null_in_visit("trip_type"), *extra_aggs
    )
    return visits.filter(F.col("trip_type").isNotNull())


def collect_purchased_categories(category: Column) -> Column:
    """Collect the distinct categories with a positive quantity into a ``bought`` column."""
    return F.collect_set(F.when(F.col("quantity") > 0, category)).alias("bought")


def purchases_by_visit(lines: DataFrame, category: Column) -> DataFrame:
    """Return each visit with its purchased categories in ``bought``, which may be empty."""
    return lines.groupBy("visit_id").agg(collect_purchased_categories(category))


def class_balance(labels: DataFrame) -> DataFrame:
    """Index the trip types in numeric order, with their submission column and share of visits."""
    class_counts = labels.groupBy("trip_type").agg(F.count("*").alias("visits"))
    classes = with_position(class_counts, "trip_type")
    return classes.select(
        "trip_type",
        F.col("position").cast("int").alias("class_index"),
        F.concat(F.lit(CLASS_COLUMN_PREFIX), "trip_type").alias("column_name"),
        "visits",
        (F.col("visits") / classes.select(F.sum("visits")).scalar()).alias("share"),
    )


def count_visits(lines: DataFrame) -> DataFrame:
    """Return one row of distinct visit counts for unioned lines, by source and label presence."""
    visits = lines.groupBy("visit_id").agg(
        F.max(is_from_train()).alias("train"),
        F.max(~is_from_train()).alias("test"),
        F.max(F.col("trip_type").isNotNull()).alias("has_label"),
    )
    return visits.agg(
        F.count("*").alias("visits"),
        F.count_if("train").alias("in_train"),
        F.count_if("test").alias("in_test"),
        F.count_if(F.col("train") & F.col("test")).alias("in_both"),
        F.count_if("has_label").alias("labelled"),
        F.count_if(~F.col("has_label")).alias("unlabelled"),
    )


def summarise_visits(lines: DataFrame) -> DataFrame:
    """Compute the size, distinct counts, returned units and main department of each visit.

    Lines are pre-aggregated per department, per item and per fineline. Counting those groups gives
    the distinct counts without any task holding a visit's full set of items in memory.
    """
    dimensions = ("department", "item_id", "fineline")

    def build_grouping_key(dimension: str) -> Column:
        return F.struct(
            *(
                F.when(F.lit(name == dimension), F.col(name)).alias(name)
                for name in dimensions
            )
        )

    # Unlike grouping sets, posexplode preserves an existing partitioning by visit.
    exploded_keys = F.posexplode(F.array(*map(build_grouping_key, dimensions))).alias(
        "facet", "key"
    )
    totals = (
        lines.select("visit_id", "quantity", exploded_keys)
        .groupBy("visit_id", "facet", *(f"key.{name}" for name in dimensions))
        .agg(
            F.count("*").alias("lines"),
            F.sum(bought_units()).alias("bought"),
            F.sum(returned_units()).alias("returned"),
        )
    )

    def sum_per_visit(column: str) -> Column:
        return F.sum(F.when(F.col("facet") == 0, F.col(column)))

    is_purchased_department = F.col("department").isNotNull() & (F.col("bought") > 0)
    top_department = F.min(
        F.when(is_purchased_department, F.struct(-F.col("bought"), "department"))
    )
    return totals.groupBy("visit_id").agg(
        sum_per_visit("lines").alias("line_count"),
        F.count("item_id").alias("item_count"),
        F.count("department").alias("department_count"),
        F.count("fineline").alias("fineline_count"),
        sum_per_visit("bought").alias("bought_units"),
        sum_per_visit("returned").alias("returned_units"),
        top_department["department"].alias("main_department"),
    )
