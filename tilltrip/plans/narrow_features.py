"""Low-dimensional dense features for high-cardinality categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.models.principal_components import PrincipalComponents
from tilltrip.operators.cleaning import union_train_test
from tilltrip.operators.folds import with_stratified_fold
from tilltrip.operators.item_encoding import ItemEncoding
from tilltrip.operators.visits import labelled_visits
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.features import get_visit_features
from tilltrip.schemas import CLASS_COLUMN_PREFIX
from tilltrip.session import run_concurrently, materialize, resolve_output_folder
from tilltrip.sources.feature_csv import TEST_FEATURES_DIR, TRAIN_FEATURES_DIR
from tilltrip.sources.folders import report, report_outputs
from tilltrip.sources.tables import read_scans, write_table

PROJECTION_DIR = "projection"


def encode_items_by_trip_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write target encodings of each visit's products, computed out of fold to avoid label leakage.

    The stored features have a column for each trip type, named as in a submission.
    """
    folder = resolve_output_folder(spark, output_dir, "item-features")
    train, test = read_scans(spark, data_dir)
    encoding = ItemEncoding.of(with_stratified_fold(labelled_visits(train)))
    visits = materialize(encoding.encode(union_train_test(train, test)))
    class_columns = (
        F.col("class_shares")[class_index].alias(f"{CLASS_COLUMN_PREFIX}{trip_type}")
        for class_index, trip_type in enumerate(encoding.classes)
    )
    _write_splits(visits.select("*", *class_columns).drop("class_shares"), folder)
    report_outputs(spark, folder, TRAIN_FEATURES_DIR, TEST_FEATURES_DIR)
    return visits


def compress_fineline_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    components: int = 50,
) -> DataFrame:
    """Reduce the wide fineline features to their principal components, and save the projection."""
    folder = resolve_output_folder(spark, output_dir, "components")
    if folder.rstrip("/") == (features_dir or "").rstrip("/"):
        raise ValueError(
            "The narrow features need a folder other than that of the wide ones"
        )
    features = get_visit_features(spark, data_dir, FeatureSet.FINELINE, features_dir)
    pca_model = PrincipalComponents.fit(features, components)
    pca_model.save(spark, f"{folder}/{PROJECTION_DIR}")
    visits = materialize(pca_model.project(features))
    _write_splits(visits, folder)

    def add_square(acc: Column, score: Column) -> Column:
        return acc + score * score

    explained_sum_squares = F.sum(F.aggregate("scores", F.lit(0.0), add_square))
    (explained_variance_ratio,) = visits.agg(
        F.try_divide(explained_sum_squares, F.sum("squared_length"))
    ).first()
    report(spark, folder, share_of_variance=explained_variance_ratio)
    report_outputs(spark, folder, TRAIN_FEATURES_DIR, TEST_FEATURES_DIR, PROJECTION_DIR)
    return visits


def _write_splits(visits: DataFrame, folder: str) -> None:
    """Write labelled and unlabelled visits as separate Parquet tables, overwriting prior output."""
    is_labelled = F.col("trip_type").isNotNull()
    unlabelled = visits.filter(~is_labelled).drop("trip_type", "fold")
    run_concurrently(
        lambda: write_table(
            visits.filter(is_labelled), f"{folder}/{TRAIN_FEATURES_DIR}"
        ),
        lambda: write_table(unlabelled, f"{folder}/{TEST_FEATURES_DIR}"),
    )
