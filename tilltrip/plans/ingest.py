"""Jobs that ingest raw CSV text and produce clean scan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrip.functions.scans import is_from_train
from tilltrip.operators.cleaning import clean_lines, union_train_test
from tilltrip.operators.repair import impute_categories
from tilltrip.session import resolve_output_folder
from tilltrip.sources.folders import report, report_outputs
from tilltrip.sources.scan_csv import read_raw_lines, validate_lines
from tilltrip.sources.tables import LINES_TABLE, read_scans, write_table, get_table_path


def load_scan_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw CSV lines as typed train and test lines, and quarantine malformed ones."""
    folder = resolve_output_folder(spark, output_dir, "delivery")
    validated = validate_lines(read_raw_lines(spark, data_dir)).store(
        f"{folder}/{LINES_TABLE}"
    )
    lines = union_train_test(validated.train, validated.test)
    return lines.select("line_no", *lines.drop("line_no").columns)


def scan_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each malformed CSV line with its rejection reason, so it can be fixed upstream."""
    return validate_lines(read_raw_lines(spark, data_dir)).rejects


def clean_scan_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated train lines and all test lines to one table, with returns zeroed."""
    folder = resolve_output_folder(spark, output_dir, "clean-lines")
    train, test = read_scans(spark, data_dir)
    lines = write_table(clean_lines(train, test), f"{folder}/clean_lines")
    report(
        spark,
        folder,
        dropped_train_lines=train.count() - lines.filter(is_from_train()).count(),
    )
    return lines


def fill_missing_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing departments and finelines from other lines of the same product.

    The output directory contains both scan tables, so any other job can use it as ``data_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, "repaired-lines")
    if folder.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "The repaired tables need a folder other than that of their input"
        )
    lines = impute_categories(union_train_test(*read_scans(spark, data_dir)))
    train = write_table(
        lines.filter(is_from_train()), get_table_path(folder, "train_scans")
    )
    test = write_table(
        lines.filter(~is_from_train()), get_table_path(folder, "test_scans")
    )
    report_outputs(spark, folder, "train_scans.parquet", "test_scans.parquet")
    return train.unionByName(test).select("source", *train.drop("source").columns)
