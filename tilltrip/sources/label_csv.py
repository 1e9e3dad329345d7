"""Read and write CSV files of per-visit trip-type labels or class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.csv_text import parse_integer
from tilltrip.schemas import CLASS_COLUMN_PREFIX, LABEL_HEADER, VISIT_HEADER


def write_labels(visits_df: DataFrame, path: str, label: str = "trip_type") -> None:
    """Write each visit with its actual or predicted trip type, overwriting existing output."""
    labels_df = visits_df.select(
        F.col("visit_id").alias(VISIT_HEADER), F.col(label).alias(LABEL_HEADER)
    )
    labels_df.write.csv(path, mode="overwrite", header=True)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read ``visit_id`` and ``trip_type``. Labels may be formatted as floats, such as ``999.0``."""
    schema = f"{VISIT_HEADER} string, {LABEL_HEADER} string"
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    ).select(
        parse_integer(F.col(VISIT_HEADER), "bigint").alias("visit_id"),
        parse_integer(F.col(LABEL_HEADER), "int").alias("trip_type"),
    )


def write_submission(visits_df: DataFrame, classes: Sequence[int], path: str) -> None:
    """Write each visit's ``probabilities`` as one column per class, overwriting existing output."""
    class_columns = (
        F.col("probabilities")[index].alias(f"{CLASS_COLUMN_PREFIX}{trip_type}")
        for index, trip_type in enumerate(classes)
    )
    submission_df = visits_df.select(
        F.col("visit_id").alias(VISIT_HEADER), *class_columns
    )
    submission_df.write.csv(path, mode="overwrite", header=True)


def read_submission(
    spark: SparkSession, path: str
) -> tuple[DataFrame, tuple[int, ...]]:
    """Read ``visit_id`` and ``probabilities``, plus the classes parsed from the header."""
    submission_df = spark.read.csv(path, header=True, mode="FAILFAST")
    class_columns = submission_df.columns[1:]
    visits_df = submission_df.select(
        F.col(VISIT_HEADER).cast("bigint").alias("visit_id"),
        F.array(*class_columns).cast("array<double>").alias("probabilities"),
    )
    return visits_df, tuple(
        int(name.removeprefix(CLASS_COLUMN_PREFIX)) for name in class_columns
    )
