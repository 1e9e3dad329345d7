"""Views of the raw lines for smoke tests and debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.operators import inspection
from tilltrip.operators.cleaning import union_train_test
from tilltrip.sources.tables import read_scans, read_table

# Debug sample: one visit gets a null label, one gets two null values, and one is left unchanged.
SAMPLE_VISITS = (25, 26, 28)
# Lines of the second visit whose fineline and department, respectively, are set to null.
SAMPLE_LINES = (76, 77)


def first_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 raw lines from each of the train and test tables, for a smoke test."""
    return union_train_test(*map(inspection.first_lines, read_scans(spark, data_dir)))


def nested_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the train lines into one record per visit, in file order."""
    return inspection.nest_baskets(read_table(spark, data_dir, "train_scans"))


def paged_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the train lines into pages, keeping record size bounded for visits of any length."""
    return inspection.paginate_baskets(read_table(spark, data_dir, "train_scans"))


def reviewed_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the visits whose label is under review."""
    reviews = read_table(spark, data_dir, "label_reviews")
    return inspection.filter_by_visits(
        union_train_test(*read_scans(spark, data_dir)), reviews
    )


def debug_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three visits and set a label and two values to null, to test null handling."""
    null_label_mask, null_category_mask, _ = (
        F.col("visit_id") == visit for visit in SAMPLE_VISITS
    )
    null_fineline_mask, null_department_mask = (
        null_category_mask & (F.col("line_no") == line) for line in SAMPLE_LINES
    )
    return inspection.nullify_where(
        read_table(spark, data_dir, "train_scans").filter(
            F.col("visit_id").isin(*SAMPLE_VISITS)
        ),
        {
            "trip_type": null_label_mask,
            "fineline": null_fineline_mask,
            "department": null_department_mask,
        },
    )
