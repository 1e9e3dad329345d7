"""Streaming jobs. Each processes all available input and returns its output table.

Rerun a job with the same ``output_dir`` to resume from its checkpoint. Each scan is counted exactly
once, even with late or duplicate data, and the result does not depend on micro-batch boundaries.
See :func:`tilltrip.streaming.replay.stream_table` for the ``replay`` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrip.models import TripClassifier
from tilltrip.operators import feed
from tilltrip.operators.cleaning import union_train_test, clip_negative_quantities
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.training import ensure_department_model
from tilltrip.session import broadcast_if_small, resolve_output_folder
from tilltrip.sources.tables import read_scans
from tilltrip.streaming.copies import deduplicate_stream
from tilltrip.streaming.replay import stream_table
from tilltrip.streaming.sinks import append_stream, upsert_stream, upsert_visits


def _read_feed_stream(
    spark: SparkSession, data_dir: str, folder: str, replay: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "till_feed", f"{folder}/inbox", replay)


def _deduplicate_scans(scans: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(scans.select("scan_id", *columns), "scan_id")


def stream_clean_scans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Append deduplicated till feed scans to a table, clipping negative quantities to zero."""
    folder = resolve_output_folder(spark, output_dir, "clean-scans")
    scans = deduplicate_stream(
        _read_feed_stream(spark, data_dir, folder, replay), "scan_id"
    )
    return append_stream(clip_negative_quantities(scans), folder)


def stream_visit_fineline_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Update each visit's sparse fineline features as its scans arrive."""
    folder = resolve_output_folder(spark, output_dir, "fineline-rows")
    columns = (*feed.required_scan_columns(FeatureSet.FINELINE), "scanned_at")
    totals = feed.aggregate_fineline_totals(
        _deduplicate_scans(_read_feed_stream(spark, data_dir, folder, replay), *columns)
    )
    return upsert_visits(totals, feed.fineline_rows, folder)


def stream_hourly_department_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Aggregate units sold and returned by hour and department. Late scans update past hours."""
    folder = resolve_output_folder(spark, output_dir, "hourly-units")
    scans = _read_feed_stream(spark, data_dir, folder, replay).filter(
        "department IS NOT NULL"
    )
    scans = _deduplicate_scans(
        scans, "department", "quantity", "scanned_at", "uploaded_at"
    )
    return upsert_stream(
        feed.hourly_department_units(scans), ["hour_start", "department"], folder
    )


def stream_trip_type_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Aggregate units by trip type and department, using each training scan's own label."""
    folder = resolve_output_folder(spark, output_dir, "running-profile")
    scans = stream_table(
        spark, data_dir, "train_scans", f"{folder}/inbox", replay
    ).drop("line_no")
    scans = scans.filter("trip_type IS NOT NULL AND department IS NOT NULL")
    totals = feed.department_units(
        deduplicate_stream(scans, *scans.columns), "trip_type"
    )
    return upsert_stream(totals, ["trip_type", "department"], folder)


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Track the feed's out-of-vocabulary departments and finelines as a signal to retrain."""
    folder = resolve_output_folder(spark, output_dir, "unseen-categories")
    known = broadcast_if_small(
        feed.known_categories(union_train_test(*read_scans(spark, data_dir)))
    )
    unseen = feed.find_unseen_categories(
        _read_feed_stream(spark, data_dir, folder, replay), known
    )
    totals = feed.aggregate_unseen_categories(
        deduplicate_stream(unseen, "scan_id", "kind")
    )
    return upsert_stream(totals, ["kind", "category"], folder)


def stream_score_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    replay: int | None = None,
) -> DataFrame:
    """Classify the feed's visits with a saved model, rescoring them as more scans arrive.

    Without ``model_dir``, the department model is fitted on the first run and reused on later runs.
    """
    folder = resolve_output_folder(spark, output_dir, "live-scores")
    model_dir = model_dir or ensure_department_model(spark, data_dir, folder)
    classifier = TripClassifier.load(spark, model_dir)
    feature_set = classifier.space.feature_set

    def score_visits(totals: DataFrame) -> DataFrame:
        predictions = classifier.predict(
            feed.build_scoring_features(totals, classifier.space)
        )
        return predictions.drop("trip_type", "ignored_units")

    scans = _deduplicate_scans(
        _read_feed_stream(spark, data_dir, folder, replay),
        *feed.required_scan_columns(feature_set),
    )
    return upsert_visits(
        feed.aggregate_scoring_totals(scans, feature_set), score_visits, folder
    )
