"""Jobs that check whether fineline codes are ambiguous across departments."""

from pyspark.sql import DataFrame, SparkSession

from tilltrip.operators import overlap
from tilltrip.sources.tables import read_table


def department_fineline_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments in name order, each with the fineline codes it uses."""
    return overlap.fineline_sets(read_table(spark, data_dir, "train_scans"))


def department_fineline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fineline codes that each pair of departments has in common."""
    return overlap.shared_finelines(read_table(spark, data_dir, "train_scans"))


def department_overlap_with_missing_codes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List the shared codes, treating null as -999 to match the fineline features."""
    return overlap.shared_finelines(
        read_table(spark, data_dir, "train_scans"), match_missing=True
    )


def department_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any departments share a code, both excluding and including null codes."""
    return overlap.summarize_overlap(read_table(spark, data_dir, "train_scans"))


def ambiguous_finelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly each shared code is distributed across its departments."""
    return overlap.find_ambiguous_finelines(read_table(spark, data_dir, "train_scans"))


def department_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group departments into connected components linked by shared fineline codes."""
    return overlap.group_connected_departments(
        read_table(spark, data_dir, "train_scans")
    )
