"""Jobs that train, save, explain and apply the trip-type classifiers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.models import (
    BoostedTrees,
    Learner,
    LinearSvm,
    LogisticRegression,
    RandomForest,
    TripClassifier,
    explain,
)
from tilltrip.operators import feed
from tilltrip.operators.features import VisitFeatures, build_features
from tilltrip.operators.reviews import apply_reviews
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.features import load_or_prepare_features, get_visit_features
from tilltrip.session import materialize, resolve_output_folder
from tilltrip.sources.folders import report_outputs
from tilltrip.sources.label_csv import write_labels, write_submission
from tilltrip.sources.tables import read_scans, read_table, write_table

# Subfolders of a job's output folder.
MODEL_DIR = "model"
SUBMISSION_DIR = "submission"
PREDICTIONS_DIR = "predictions"
SCORES_DIR = "scores"
IMPORTANCES_DIR = "importances"


def fit_and_save(
    learner: Learner, features: VisitFeatures, folder: str
) -> TripClassifier:
    """Fit on the labelled visits and save the classifier under ``folder``."""
    classifier = TripClassifier.fit(learner, features)
    classifier.save(features.rows.sparkSession, f"{folder}/{MODEL_DIR}")
    return classifier


def ensure_department_model(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return the path of the boosted department model under ``folder``, fitting it if missing."""
    path = f"{folder}/{MODEL_DIR}"
    if not TripClassifier.is_saved(spark, path):
        fit_and_save(
            BoostedTrees(),
            get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT),
            folder,
        )
    return path


def write_predictions(
    classifier: TripClassifier, scored_df: DataFrame, folder: str
) -> None:
    """Write the submission for unlabelled visits: probabilities if available, else trip types."""
    unlabelled_df = scored_df.filter(F.col("trip_type").isNull())
    path = f"{folder}/{SUBMISSION_DIR}"
    if classifier.model.gives_probabilities:
        write_submission(unlabelled_df, classifier.classes, path)
    else:
        write_labels(unlabelled_df, path, label="predicted_type")


def write_importances(
    spark: SparkSession, classifier: TripClassifier, folder: str
) -> None:
    """Write the classifier's feature importances."""
    write_table(
        explain.importance_table(spark, classifier), f"{folder}/{IMPORTANCES_DIR}"
    )


def _fit_and_write_submission(
    learner: Learner, features: VisitFeatures, output_dir: str | None
) -> DataFrame:
    """Fit, score all visits, and write the class probabilities of the unlabelled ones."""
    folder = resolve_output_folder(features.rows.sparkSession, output_dir, "training")
    classifier = fit_and_save(learner, features, folder)
    scored_df = materialize(classifier.predict(features))
    write_predictions(classifier, scored_df, folder)
    report_outputs(scored_df.sparkSession, folder, MODEL_DIR, SUBMISSION_DIR)
    return scored_df


def _fit_and_write_predictions(
    learner: Learner, features: VisitFeatures, output_dir: str | None
) -> DataFrame:
    """Fit, score all visits, and write the predicted trip type of the unlabelled ones."""
    folder = resolve_output_folder(features.rows.sparkSession, output_dir, "training")
    scored_df = materialize(fit_and_save(learner, features, folder).predict(features))
    unlabelled_df = scored_df.filter(F.col("trip_type").isNull())
    write_labels(unlabelled_df, f"{folder}/{PREDICTIONS_DIR}", label="predicted_type")
    report_outputs(scored_df.sparkSession, folder, MODEL_DIR, PREDICTIONS_DIR)
    return scored_df


def train_and_submit_departments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit boosted trees on the prepared department files and write the submission."""
    features = load_or_prepare_features(
        spark, data_dir, FeatureSet.DEPARTMENT, features_dir
    )
    return _fit_and_write_submission(
        BoostedTrees(), features.materialized(), output_dir
    ).drop("predicted_type")


def train_and_submit_finelines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit boosted trees on the prepared fineline files and write the submission."""
    features = load_or_prepare_features(
        spark, data_dir, FeatureSet.FINELINE, features_dir
    )
    return _fit_and_write_submission(
        BoostedTrees(), features.materialized(), output_dir
    ).drop("predicted_type")


def retrain_after_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the reviewed labels, refit the boosted trees and overwrite the submission."""
    features = build_features(*read_scans(spark, data_dir), FeatureSet.DEPARTMENT)
    relabelled_df = apply_reviews(
        features.rows, read_table(spark, data_dir, "label_reviews")
    )
    features = replace(features, rows=relabelled_df).materialized()
    return _fit_and_write_submission(BoostedTrees(), features, output_dir).drop(
        "predicted_type"
    )


def forest_trip_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest on department features and write the submission."""
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return _fit_and_write_submission(RandomForest(), features, output_dir)


def logistic_fineline_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit multinomial logistic regression on fineline features and write the submission."""
    features = get_visit_features(spark, data_dir, FeatureSet.FINELINE, features_dir)
    return _fit_and_write_submission(LogisticRegression(), features, output_dir)


def predict_trip_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit boosted trees on department features and write each visit's most likely trip type."""
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    scored_df = _fit_and_write_predictions(BoostedTrees(), features, output_dir)
    return scored_df.withColumn("probability", F.array_max("probabilities")).drop(
        "probabilities"
    )


def svm_trip_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit linear SVMs on department features and write the predicted trip types."""
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return _fit_and_write_predictions(LinearSvm(), features, output_dir)


def submit_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feature files in ``data_dir`` with a saved model and write the submission."""
    classifier = TripClassifier.load(spark, model_dir)
    features = load_or_prepare_features(
        spark, data_dir, classifier.space.feature_set, data_dir
    )
    scored_df = materialize(classifier.predict_probabilities(features))
    folder = resolve_output_folder(spark, output_dir, "submitting")
    write_predictions(classifier, scored_df, folder)
    report_outputs(spark, folder, SUBMISSION_DIR, model=model_dir)
    return scored_df


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the till feed's visits using only a saved model, ignoring unseen categories.

    Without ``model_dir``, the boosted department model is fitted and saved first.
    """
    folder = resolve_output_folder(spark, output_dir, "scoring")
    if model_dir is None:
        model_dir = f"{folder}/{MODEL_DIR}"
        features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT)
        _verify_saved_model(
            fit_and_save(BoostedTrees(), features, folder), model_dir, features
        )
    classifier = TripClassifier.load(spark, model_dir)
    required_columns = feed.required_scan_columns(classifier.space.feature_set)
    scans_df = (
        read_table(spark, data_dir, "till_feed")
        .select("scan_id", *required_columns)
        .distinct()
    )
    totals_df = feed.aggregate_scoring_totals(scans_df, classifier.space.feature_set)
    scored_df = classifier.predict(
        feed.build_scoring_features(totals_df, classifier.space)
    )
    return write_table(scored_df.drop("trip_type", "scans"), f"{folder}/{SCORES_DIR}")


def _verify_saved_model(
    fitted: TripClassifier, path: str, features: VisitFeatures
) -> None:
    """Raise if the classifier at ``path`` differs from ``fitted`` in scores, space or classes."""
    reloaded = TripClassifier.load(features.rows.sparkSession, path)
    expected_df = fitted.model.score(features.rows).withColumnRenamed(
        "scores", "expected"
    )
    mismatch_count = (
        reloaded.model.score(expected_df)
        .filter(F.col("scores") != F.col("expected"))
        .count()
    )
    if mismatch_count or (reloaded.space, reloaded.classes) != (
        fitted.space,
        fitted.classes,
    ):
        raise RuntimeError(
            f"The classifier saved at {path} differs from the fitted one"
        )


def explain_visit_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute how removing each department changes the probability of a visit's trip type."""
    folder = resolve_output_folder(spark, output_dir, "training")
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return explain.category_effects(
        fit_and_save(BoostedTrees(), features, folder), features
    )


def boosted_split_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the department features by how often the boosted trees split on them."""
    folder = resolve_output_folder(spark, output_dir, "training")
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return explain.split_ranking(spark, fit_and_save(BoostedTrees(), features, folder))


def forest_impurity_importance(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Rank the department features by impurity decrease in a random forest."""
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return explain.impurity_ranking(spark, TripClassifier.fit(RandomForest(), features))


def logistic_department_weights(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return the logistic regression weight of each department feature for each trip type."""
    features = get_visit_features(spark, data_dir, FeatureSet.DEPARTMENT, features_dir)
    return explain.weight_table(
        spark, TripClassifier.fit(LogisticRegression(), features)
    )
