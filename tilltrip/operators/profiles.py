"""Purchase profiles of each trip type, by category and by weekday."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import dense_slice, literal_array
from tilltrip.functions.scans import bought_units, first_non_null_in_visit
from tilltrip.operators.cleaning import aggregate_clean_visits
from tilltrip.operators.features import (
    VisitFeatures,
    pair_totals,
    collect_positive_entries,
)
from tilltrip.operators.visits import labelled_visits
from tilltrip.schemas import WEEKDAYS
from tilltrip.session import materialize

TOP_PAIRS = 20
UNKNOWN_WEEKDAY = "unknown"


def class_profile(features: VisitFeatures) -> DataFrame:
    """Sum ``units`` per trip type and category, including zero totals.

    ``ordinal`` is the one-based category index, which determines the bar order in charts.
    """
    space = features.space
    entry = F.inline_outer(F.arrays_zip("indices", "units")).alias(
        "feature_index", "units"
    )
    totals = (
        features.labelled.select("trip_type", entry)
        .groupBy("trip_type", "feature_index")
        .agg(F.sum("units").alias("units"))
        .groupBy("trip_type")
        .agg(collect_positive_entries("feature_index").alias("entries"))
    )
    dense_units = dense_slice(
        F.col("entries.feature_index"), F.col("entries.units"), space.category_positions
    )
    return (
        totals.select(
            "trip_type", F.posexplode(dense_units).alias("feature_index", "units")
        )
        .join(space.category_index(totals.sparkSession), "feature_index")
        .select(
            "trip_type",
            F.col("category").alias(space.feature_set.value),
            (F.col("feature_index") + 1).alias("ordinal"),
            "units",
        )
    )


def top_pairs(train: DataFrame, limit: int = TOP_PAIRS) -> DataFrame:
    """Return the top department and fineline pairs per trip type, ranked by cleaned units."""
    entries = collect_positive_entries("department", "fineline").alias("entries")
    visits = aggregate_clean_visits(
        train, lambda df: labelled_visits(pair_totals(df), entries)
    )
    sales = materialize(
        visits.select("trip_type", F.inline("entries"))
        .groupBy("trip_type", "department", "fineline")
        .agg(F.sum("units").alias("units"))
    )
    window = Window.partitionBy("trip_type").orderBy(
        F.desc("units"), "department", "fineline"
    )
    class_units = sales.groupBy("trip_type").agg(F.sum("units").alias("class_units"))
    return (
        sales.withColumn("ordinal", F.row_number().over(window))
        .filter(F.col("ordinal") <= limit)
        .join(class_units, "trip_type")
        .withColumn("share", F.col("units") / F.col("class_units"))
        .select("trip_type", "ordinal", "department", "fineline", "units", "share")
    )


def weekday_profile(train: DataFrame) -> DataFrame:
    """Total visits and cleaned units per trip type and weekday, including unknowns and zeros."""
    visit_aggs = first_non_null_in_visit("weekday"), F.sum(bought_units()).alias(
        "units"
    )
    visits = aggregate_clean_visits(train, lambda df: labelled_visits(df, *visit_aggs))
    weekday = F.col("weekday")
    day = F.when(weekday.isin(*WEEKDAYS), weekday).otherwise(UNKNOWN_WEEKDAY)
    weekday_totals = (
        visits.groupBy("trip_type", day.alias("weekday"))
        .agg(
            F.struct(F.count("*").alias("visits"), F.sum("units").alias("units")).alias(
                "totals"
            )
        )
        .groupBy("trip_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "totals"))).alias(
                "week"
            ),
            F.sum("totals.visits").alias("class_visits"),
        )
    )
    all_days = literal_array((*WEEKDAYS, UNKNOWN_WEEKDAY), "string")
    day_visits, day_units = (
        F.coalesce(F.try_element_at("week", weekday)[metric], F.lit(0))
        for metric in ("visits", "units")
    )
    return weekday_totals.withColumn("weekday", F.explode(all_days)).select(
        "trip_type",
        "weekday",
        day_visits.alias("visits"),
        day_units.alias("units"),
        (day_visits / F.col("class_visits")).alias("share"),
    )
