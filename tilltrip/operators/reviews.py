"""Label corrections from manual reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.scans import first_non_null_in_visit


def _review_sort_key() -> Column:
    """Return a struct that orders reviews by ``reviewed_at``, then by ``review_id``."""
    return F.struct("reviewed_at", "review_id", "trip_type")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest ``review`` for each visit by review time, regardless of arrival order."""
    return reviews.groupBy("visit_id").agg(F.max(_review_sort_key()).alias("review"))


def apply_reviews(visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Overwrite each reviewed visit's ``trip_type`` with its latest review's, even if null."""
    review = F.col("review")
    label = F.when(review.isNull(), F.col("trip_type")).otherwise(review["trip_type"])
    joined_df = visits.join(get_latest_reviews(reviews), "visit_id", "left")
    return joined_df.withColumn("trip_type", label).drop("review")


def build_initial_labels(lines: DataFrame) -> DataFrame:
    """Build one label record per visit, before any reviews are applied.

    Unlabelled visits also get a record, with a null ``trip_type``. This distinguishes them from
    unknown visits and lets a withdrawn label act as a tombstone for late-arriving older reviews.
    """
    return (
        lines.groupBy("visit_id")
        .agg(first_non_null_in_visit("trip_type"))
        .withColumns(
            {
                "original_type": F.col("trip_type"),
                "review_id": F.lit(None).cast("bigint"),
                "reviewed_at": F.lit(None).cast("timestamp"),
            }
        )
    )


def compute_label_updates(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the updated version of each label record that ``reviews`` supersede."""
    is_newer = F.col("review_id").isNull() | (F.col("review") > _review_sort_key())
    return (
        labels.join(get_latest_reviews(reviews), "visit_id")
        .filter(is_newer)
        .select("visit_id", "original_type", "review.*")
        .select(*labels.columns)
    )
