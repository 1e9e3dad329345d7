"""Operators on deduplicated scans from the till feed. Totals support batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.scans import bought_units, first_non_null, returned_units
from tilltrip.functions.times import utc_hour
from tilltrip.operators.features import (
    VisitFeatures,
    assemble_features,
    category_totals,
    feature_totals,
    collect_positive_entries,
)
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.schemas import TEST


def _scans_to_lines(scans: DataFrame) -> DataFrame:
    """Convert scans to unlabelled lines, using ``scan_id`` as the line number."""
    return scans.withColumns(
        {
            "source": F.lit(TEST),
            "line_no": F.col("scan_id"),
            "trip_type": F.lit(None).cast("int"),
        }
    )


def hourly_department_units(scans: DataFrame) -> DataFrame:
    """Total scans and units per UTC hour and department. A null scan time uses the upload time."""
    hour = utc_hour(F.coalesce("scanned_at", "uploaded_at"))
    return (
        scans.filter(F.col("department").isNotNull())
        .groupBy(hour.alias("hour_start"), "department")
        .agg(
            F.count("*").alias("scans"),
            F.sum(bought_units()).alias("bought_units"),
            F.sum(returned_units()).alias("returned_units"),
        )
    )


def department_units(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute ``line_count`` and bought ``units`` by ``keys`` and department, excluding nulls."""
    return (
        lines.dropna(subset=[*keys, "department"])
        .groupBy(*keys, "department")
        .agg(F.count("*").alias("line_count"), F.sum(bought_units()).alias("units"))
    )


def _explode_categories(lines: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each line's non-null department and fineline into ``kind`` and ``category`` rows."""
    return (
        lines.withColumn("fineline", F.col("fineline").cast("string"))
        .unpivot(list(id_columns), ["department", "fineline"], "kind", "category")
        .filter(F.col("category").isNotNull())
    )


def known_categories(lines: DataFrame) -> DataFrame:
    """Return the distinct departments and finelines of ``lines``, as ``kind`` and ``category``."""
    return _explode_categories(
        lines.select("department", "fineline").distinct()
    ).distinct()


def find_unseen_categories(scans: DataFrame, known: DataFrame) -> DataFrame:
    """Return a row for each scan's ``kind`` and ``category`` that is not in ``known``."""
    categories = _explode_categories(scans, "scan_id", "quantity", "uploaded_at")
    return categories.join(known, ["kind", "category"], "left_anti")


def aggregate_unseen_categories(unseen: DataFrame) -> DataFrame:
    """Aggregate :func:`find_unseen_categories` to scans, units and first upload per category."""
    return unseen.groupBy("kind", "category").agg(
        F.count("*").alias("scans"),
        F.sum(bought_units()).alias("units"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    )


def required_scan_columns(feature_set: FeatureSet) -> list[str]:
    """Return the columns, besides ``scan_id``, needed for totals per visit and category."""
    return ["visit_id", "weekday", "quantity", feature_set.value]


def aggregate_fineline_totals(scans: DataFrame) -> DataFrame:
    """Aggregate scans by visit and fineline, as input to :func:`fineline_rows`."""
    extra_aggs = F.count("*").alias("scans"), F.max("scanned_at").alias(
        "last_scanned_at"
    )
    return category_totals(_scans_to_lines(scans), FeatureSet.FINELINE, *extra_aggs)


def fineline_rows(cells: DataFrame) -> DataFrame:
    """Return one sparse row of fineline units per visit."""
    entries = collect_positive_entries("category")
    return cells.groupBy("visit_id").agg(
        first_non_null("weekday", "category").alias("weekday"),
        entries["category"].alias("finelines"),
        entries["units"].alias("units"),
        F.sum("scans").alias("scans"),
        F.max("last_scanned_at").alias("last_scanned_at"),
    )


def aggregate_scoring_totals(scans: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Aggregate scans by visit and category, as input to :func:`build_scoring_features`."""
    extra_aggs = F.count("*").alias("scans"), F.sum(bought_units()).alias("all_units")
    return feature_totals(_scans_to_lines(scans), feature_set, *extra_aggs)


def build_scoring_features(cells: DataFrame, space: FeatureSpace) -> VisitFeatures:
    """Build features in a saved model's ``space``, with in- and out-of-vocabulary unit totals."""
    known_units = F.sum(
        F.when(F.col("feature_index").isNotNull(), F.col("units")).otherwise(0)
    )
    return assemble_features(
        cells,
        space,
        F.sum("scans").alias("scans"),
        known_units.alias("known_units"),
        (F.sum("all_units") - known_units).alias("ignored_units"),
    )
