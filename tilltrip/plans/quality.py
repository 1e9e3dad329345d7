"""Data quality audits and size estimates to review before training on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tilltrip.operators import estimates, quality
from tilltrip.operators.cleaning import (
    cleaning_impact,
    audit_duplicates,
    union_train_test,
)
from tilltrip.operators.visits import count_visits
from tilltrip.sources.tables import read_scans, read_table


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines before and after deduplication."""
    return audit_duplicates(read_table(spark, data_dir, "train_scans"))


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visits overall, per source table, and with and without a label."""
    return count_visits(union_train_test(*read_scans(spark, data_dir)))


def scan_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid weekdays, returns and duplicates in the raw train and test lines."""
    return union_train_test(*map(quality.quality_findings, read_scans(spark, data_dir)))


def conflicting_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose lines have conflicting labels, weekdays or source tables."""
    return quality.find_visit_conflicts(union_train_test(*read_scans(spark, data_dir)))


def cleaning_impact_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplication and zeroing returns affect the train units per department."""
    return cleaning_impact(read_table(spark, data_dir, "train_scans"), by="department")


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that map to multiple categories, along with their most frequent one."""
    return quality.find_item_conflicts(union_train_test(*read_scans(spark, data_dir)))


def train_test_fineline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each fineline's frequency between train and test visits."""
    return quality.fineline_drift(union_train_test(*read_scans(spark, data_dir)))


def approx_department_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visit, product and fineline counts of each department."""
    return estimates.department_cardinalities(
        union_train_test(*read_scans(spark, data_dir))
    )


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the cleaned units per visit for each trip type."""
    return estimates.basket_size_quantiles(read_table(spark, data_dir, "train_scans"))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.1% of all lines."""
    return estimates.find_heavy_hitters(union_train_test(*read_scans(spark, data_dir)))
