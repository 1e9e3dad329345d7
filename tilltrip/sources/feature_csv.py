"""Read and write prepared feature files: dense CSV on disk, sparse rows in Spark.

A folder contains ``train_features``, ``test_features`` and ``labels``. Each is a set of CSV part
files with a header in every part. The parts of a large matrix are compressed with gzip.

The matrices have thousands of columns, nearly all zero, and column names that may differ only in
case, so features are never loaded as individual Spark columns. Writing fills the gaps between a
row's sparse entries with zeros; reading splits each line at its nonzero cells.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.ordering import row_index_in_partition
from tilltrip.operators.vocabulary import FeatureSpace
from tilltrip.schemas import VISIT_HEADER
from tilltrip.session import run_concurrently
from tilltrip.sources.label_csv import read_labels, write_labels

TRAIN_FEATURES_DIR = "train_features"
TEST_FEATURES_DIR = "test_features"
LABELS_DIR = "labels"
# Matrices are compressed if their estimated plain text size exceeds this threshold.
MAX_UNCOMPRESSED_BYTES = 256 << 20

# Runs of zeros compress well even at the fastest level.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_ZERO_CELL = ",0"
# Matches a cell plus its trailing zero cells and comma, which the regex engine scans efficiently.
_CELL_RUN_PATTERN = "[^,]++[,0]*"
_INITIAL_HEADER_LINES = 8


def write_feature_files(features: VisitFeatures, folder: str) -> None:
    """Write train features, test features and labels, overwriting existing output."""
    header = _format_header([VISIT_HEADER, *features.space.column_names])
    cells = _format_cells(features.space.size)
    estimated_bytes = features.rows.count() * features.space.size * len(_ZERO_CELL)
    write_args = (
        header,
        cells,
        _GZIP_OPTIONS if estimated_bytes > MAX_UNCOMPRESSED_BYTES else {},
    )
    run_concurrently(
        lambda: _write_matrix(
            features.labelled, *write_args, f"{folder}/{TRAIN_FEATURES_DIR}"
        ),
        lambda: _write_matrix(
            features.unlabelled, *write_args, f"{folder}/{TEST_FEATURES_DIR}"
        ),
        lambda: write_labels(features.labelled, f"{folder}/{LABELS_DIR}"),
    )


def read_feature_files(spark: SparkSession, folder: str) -> VisitFeatures:
    """Read prepared feature files, inferring the feature set and its columns from the headers.

    Labels are joined on ``visit_id``. A train visit without a label, or vice versa, is an error.
    """
    train_df, space = read_matrix(spark, f"{folder}/{TRAIN_FEATURES_DIR}")
    test_df, test_space = read_matrix(spark, f"{folder}/{TEST_FEATURES_DIR}")
    if space != test_space:
        raise ValueError(f"Train and test features in {folder} have different columns")
    is_matched = F.col("trip_type").isNotNull() & F.col("indices").isNotNull()
    error_message = F.format_string(
        "Visit %d lacks its features or its label", "visit_id"
    )
    labelled_df = train_df.join(
        read_labels(spark, f"{folder}/{LABELS_DIR}"), "visit_id", "full"
    ).withColumn(
        "trip_type",
        F.when(is_matched, F.col("trip_type")).otherwise(F.raise_error(error_message)),
    )
    features_df = labelled_df.unionByName(test_df, allowMissingColumns=True)
    return VisitFeatures(
        features_df.select("visit_id", "trip_type", "indices", "units"), space
    )


def read_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureSpace]:
    """Read a matrix as ``visit_id``, ``indices`` and ``units``, plus its header's feature space."""
    first_record = _read_first_record(spark.read.text(path, lineSep="\n"))
    column_names = next(csv.reader(first_record), [])
    if column_names[:1] != [VISIT_HEADER]:
        raise ValueError(f"{path} does not start with a header")
    space = FeatureSpace.of_columns(column_names[1:])
    header_lines = re.split("[\r\n]", "".join(first_record))
    lines_df = spark.read.text(path).filter(~F.col("value").isin(header_lines))
    return _parse_cells(lines_df, space.size), space


def _read_first_record(lines_df: DataFrame) -> list[str]:
    """Return the lines of the first CSV record. Quoted names may span any number of lines."""
    line_limit = _INITIAL_HEADER_LINES
    while True:
        first_lines = [f"{line}\n" for (line,) in lines_df.head(line_limit)]
        reader = csv.reader(first_lines)
        next(reader, None)
        if reader.line_num < line_limit:
            return first_lines[: reader.line_num]
        line_limit *= 8


def _write_matrix(
    df: DataFrame, header: str, cells: Column, options: dict[str, str], path: str
) -> None:
    if df.isEmpty():
        lines_df = df.sparkSession.range(1, numPartitions=1).select(F.lit(header))
    else:
        header_prefix = F.when(row_index_in_partition() == 0, header + "\n").otherwise(
            ""
        )
        lines_df = df.select(F.concat(header_prefix, "visit_id", cells))
    # Write one file per partition; any additional files would be missing the header.
    lines_df.write.mode("overwrite").options(maxRecordsPerFile=0, **options).text(path)


def _format_header(column_names: list[str]) -> str:
    duplicates = [name for name, count in Counter(column_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Feature columns would have identical names: {duplicates}")
    buffer = io.StringIO()
    csv.writer(buffer).writerow(column_names)
    return buffer.getvalue().removesuffix("\r\n")


def _format_cells(num_features: int) -> Column:
    """Format a sparse row as dense CSV cells, each prefixed with a comma."""
    indices = F.col("indices")

    def format_zeros_before(index: Column, position: Column) -> Column:
        previous_index = F.coalesce(F.get(indices, position - 1), F.lit(-1))
        return F.repeat(F.lit(_ZERO_CELL), index - previous_index - 1)

    runs = F.transform(
        indices,
        lambda index, i: F.concat(
            format_zeros_before(index, i), F.lit(","), F.get("units", i)
        ),
    )
    return F.concat(
        F.array_join(runs, ""),
        format_zeros_before(F.lit(num_features), F.size(indices)),
    )


def _parse_cells(lines_df: DataFrame, num_features: int) -> DataFrame:
    """Parse dense CSV lines into sparse rows.

    Each line is split into runs of one value and its trailing zero cells. The first value is the
    visit ID.
    """

    def get_first_cell(run: Column) -> Column:
        return F.substring_index(run, ",", 1)

    def count_cells(run: Column, cell: Column) -> Column:
        num_zeros = (
            (F.octet_length(run) - F.octet_length(cell)) / len(_ZERO_CELL)
        ).cast("int")
        return F.when(
            run == F.concat(cell, F.repeat(F.lit(_ZERO_CELL), num_zeros), comma),
            num_zeros + 1,
        )

    def append_offset(offsets: Column, run_length: Column) -> Column:
        return F.concat(offsets, F.array(F.element_at(offsets, -1) + run_length))

    comma = F.lit(",")
    # Other tools write integers as floats, such as 3.0.
    text = F.replace(F.concat("value", comma), F.lit(".0,"), comma)
    runs_df = lines_df.select(
        F.regexp_extract_all(text, F.lit(_CELL_RUN_PATTERN), 0).alias("runs")
    )
    # Offsets are the cumulative sum of run lengths, starting at -1 for the visit ID.
    offsets = F.aggregate(
        F.zip_with("runs", "cells", count_cells), F.array(F.lit(-1)), append_offset
    )
    parsed_df = runs_df.withColumn("cells", F.transform("runs", get_first_cell)).select(
        F.transform("cells", lambda cell: cell.try_cast("bigint")).alias("numbers"),
        offsets.alias("starts"),
    )
    indices, units = (
        F.slice(name, 2, F.size("numbers") - 1) for name in ("starts", "numbers")
    )
    visit_id = F.get("numbers", 0)
    is_complete = visit_id.isNotNull() & (F.element_at("starts", -1) == num_features)
    is_valid = is_complete & F.forall(units, lambda cell: cell > 0)
    parse_error = F.raise_error(
        F.format_string("Damaged feature line for visit %s", visit_id)
    )
    return parsed_df.select(
        visit_id.alias("visit_id"),
        F.when(is_valid, indices).otherwise(parse_error).alias("indices"),
        units.alias("units"),
    )
