"""Jobs that build per-visit features, write feature files and compute selection statistics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilltrip.operators import relevance
from tilltrip.operators.cleaning import (
    deduplicate_lines,
    aggregate_clean_visits,
    union_train_test,
)
from tilltrip.operators.features import (
    VisitFeatures,
    build_features,
    category_totals,
    pair_vectors,
    pair_vocabulary,
)
from tilltrip.operators.visits import labelled_visits, summarise_visits
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace, vocabulary_report
from tilltrip.session import new_scratch_path, resolve_output_folder
from tilltrip.sources.feature_csv import read_feature_files, write_feature_files
from tilltrip.sources.folders import report
from tilltrip.sources.tables import read_scans, read_table, write_table


def get_visit_features(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet,
    features_dir: str | None = None,
) -> VisitFeatures:
    """Return the features of all train and test visits, materialized for reuse.

    If ``features_dir`` is given, read its prepared files and ignore ``feature_set``.
    """
    if features_dir is not None:
        return read_feature_files(spark, features_dir).materialized()
    return build_features(*read_scans(spark, data_dir), feature_set).materialized()


def get_comparable_features(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet,
    features_dir: str | None = None,
) -> VisitFeatures:
    """Like :func:`get_visit_features`, but labels, and hence folds, match across feature sets.

    If a visit has conflicting labels, sorting by fineline and by department can select different
    ones, so the department order is always used. Prepared files keep their own labels.
    """
    if features_dir is not None or feature_set is FeatureSet.DEPARTMENT:
        return get_visit_features(spark, data_dir, feature_set, features_dir)
    train, test = read_scans(spark, data_dir)
    features = build_features(train, test, feature_set)
    relabelled = features.rows.drop("trip_type").join(
        labelled_visits(train), "visit_id", "left"
    )
    return replace(features, rows=relabelled).materialized()


def prepare_feature_files(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet, folder: str
) -> VisitFeatures:
    """Write the feature and label files to ``folder`` and return the features."""
    features = get_visit_features(spark, data_dir, feature_set)
    write_feature_files(features, folder)
    report(spark, folder, visits=features.rows.count(), features=features.space.size)
    return features


def load_or_prepare_features(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet,
    features_dir: str | None,
) -> VisitFeatures:
    """Read the feature files in ``features_dir``, preparing them first if it is not given."""
    if features_dir is None:
        features_dir = new_scratch_path(spark, "features")
        prepare_feature_files(spark, data_dir, feature_set, features_dir)
    features = read_feature_files(spark, features_dir)
    if not features.space.categories:
        # The feature set cannot be inferred from a header with only weekday flags.
        return replace(features, space=FeatureSpace(feature_set, ()))
    return features


def prepare_department_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test features (units per department, weekday flags) and labels."""
    folder = resolve_output_folder(spark, output_dir, "features")
    return prepare_feature_files(
        spark, data_dir, FeatureSet.DEPARTMENT, folder
    ).as_dense()


def prepare_fineline_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test features (units per fineline, weekday flags) and labels."""
    folder = resolve_output_folder(spark, output_dir, "features")
    return prepare_feature_files(
        spark, data_dir, FeatureSet.FINELINE, folder
    ).as_sparse()


def prepared_fineline_statistics(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Summarise every column of the prepared fineline files, to find empty and rare features."""
    features = load_or_prepare_features(
        spark, data_dir, FeatureSet.FINELINE, features_dir
    )
    return relevance.column_statistics(features)


def visit_fineline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleaned units per visit and fineline, keeping the first label and weekday."""
    lines = union_train_test(*read_scans(spark, data_dir))
    totals = aggregate_clean_visits(
        lines, lambda df: category_totals(df, FeatureSet.FINELINE)
    )
    return totals.withColumnRenamed("category", "fineline")


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both feature matrices in order, with train and test presence flags."""
    return vocabulary_report(union_train_test(*read_scans(spark, data_dir)))


def department_fineline_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sparse visit vectors over (department, fineline) pairs, and their vocabulary."""
    folder = resolve_output_folder(spark, output_dir, "pair-vectors")
    lines = union_train_test(*read_scans(spark, data_dir))
    vocabulary = write_table(pair_vocabulary(lines), f"{folder}/pair_features")
    return write_table(pair_vectors(lines, vocabulary), f"{folder}/pair_vectors")


def visit_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, distinct counts, returned units and main department of each visit."""
    return aggregate_clean_visits(
        union_train_test(*read_scans(spark, data_dir)), summarise_visits
    )


def fineline_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic between buying each fineline and the trip type."""
    return relevance.fineline_dependence(read_table(spark, data_dir, "train_scans"))


def category_label_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip type mutual information for departments, finelines, their pairs and items."""
    return relevance.label_mutual_information(
        deduplicate_lines(read_table(spark, data_dir, "train_scans"))
    )
