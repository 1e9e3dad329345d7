"""Check the results and output files of the model training jobs at their full settings."""

import inspect
import json

import numpy as np
import pytest

from tests.compare import read_csv_folder, collect_sorted_rows, run_duckdb_query
from tests.matrices import column, entropy
from tilltrip.catalog import JOBS
from tilltrip.equivalent_sql import equivalent_sql

# Jobs that write a submission, mapped to their maximum log loss as a fraction of class entropy.
SUBMISSION_JOBS = {
    "train_and_submit_departments": 0.6,
    "train_and_submit_finelines": 0.7,
    "retrain_after_reviews": 0.6,
    "forest_trip_classifier": 0.4,
    "logistic_fineline_classifier": 0.55,
}
# Jobs that write predicted trip types, mapped to their minimum accuracy.
CLASSIFICATION_JOBS = {"predict_trip_types": 0.65, "svm_trip_classifier": 0.55}


@pytest.fixture(scope="module")
def visits(small_dir):
    """Return each visit's label and department features, computed in DuckDB and sorted by id."""
    table = run_duckdb_query(small_dir, equivalent_sql()["prepare_department_features"])
    return {
        name: np.array(values)
        for name, values in table.sort_by("visit_id").to_pydict().items()
    }


@pytest.fixture(scope="module")
def class_entropy(visits):
    return entropy(visits["trip_type"][visits["split"] == "train"])


def split_labels(result):
    """Return a mask of labelled visits, the distinct classes, and those visits' class indices."""
    trip_types = column(result, "trip_type")
    is_labelled = np.not_equal(trip_types, None)
    return is_labelled, *np.unique(
        trip_types[is_labelled].astype(int), return_inverse=True
    )


def assert_submission_matches(result, output_dir):
    is_labelled, _, _ = split_labels(result)
    expected = np.column_stack(
        [column(result, "visit_id"), column(result, "probabilities")]
    )
    _, rows = read_csv_folder(output_dir / "submission")
    assert sorted(np.array(rows, float).tolist()) == expected[~is_labelled].tolist()


def test_feed_predictions_mostly_match_modal_type_of_top_department(
    spark, medium_dir, tmp_path
):
    batch_df = JOBS["score_with_saved_model"](spark, medium_dir, str(tmp_path))
    stream_df = JOBS["stream_score_visits"](
        spark, medium_dir, model_dir=str(tmp_path / "model")
    )
    baseline = run_duckdb_query(
        medium_dir,
        """
        WITH labelled AS (
            SELECT arg_max(department, units) AS department, min(trip_type) AS trip_type
            FROM (
                SELECT visit_id, department, sum(quantity) AS units, min(trip_type) AS trip_type
                FROM (SELECT DISTINCT * EXCLUDE line_no FROM train_scans)
                WHERE quantity > 0 AND department IS NOT NULL GROUP BY ALL
            ) GROUP BY visit_id
        )
        SELECT visit_id, arg_max(usual_type, units) AS usual_type
        FROM (
            SELECT visit_id, department, sum(quantity) AS units
            FROM (SELECT DISTINCT * FROM till_feed) WHERE quantity > 0 GROUP BY ALL
        )
        JOIN (SELECT department, mode(trip_type) AS usual_type FROM labelled GROUP BY ALL)
            USING (department)
        GROUP BY visit_id
        """,
    ).to_pandas()
    for scored_df in (batch_df, stream_df):
        joined = (
            scored_df.where("known_units > 0")
            .toPandas()
            .merge(baseline, "left", "visit_id")
        )
        assert (joined.predicted_type == joined.usual_type).mean() > 0.6


def test_batch_and_streaming_scores_match(spark, awkward_dir, tmp_path):
    batch_df = JOBS["score_with_saved_model"](
        spark, awkward_dir, str(tmp_path / "batch")
    )
    stream_df = JOBS["stream_score_visits"](
        spark, awkward_dir, str(tmp_path / "stream")
    )
    assert collect_sorted_rows(batch_df.drop("ignored_units")) == collect_sorted_rows(
        stream_df.drop("scans")
    )
    expected = run_duckdb_query(
        awkward_dir,
        """
        SELECT
            visit_id,
            coalesce(sum(quantity) FILTER (quantity > 0 AND department IN (
                SELECT department FROM train_scans UNION SELECT department FROM test_scans
            )), 0) AS known,
            coalesce(sum(quantity) FILTER (quantity > 0), 0) - known,
            count(*)
        FROM (SELECT DISTINCT * FROM till_feed)
        GROUP BY visit_id
        ORDER BY visit_id
        """,
    )
    units_df = batch_df.select("visit_id", "known_units", "ignored_units")
    counts_df = units_df.join(stream_df.select("visit_id", "scans"), "visit_id")
    assert sorted(counts_df.collect()) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]


def test_clusters_are_a_fixed_point_of_k_means(spark, small_dir, tmp_path, visits):
    result = JOBS["cluster_visits"](spark, small_dir, str(tmp_path))
    units = visits["department_units"]
    has_units = units.sum(axis=1) > 0
    points = units[has_units] / units[has_units].sum(axis=1)[:, None]
    clusters = column(result, "cluster")
    assert (column(result, "visit_id") == visits["visit_id"][has_units]).all()
    assert list(dict.fromkeys(clusters)) == list(range(12))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(12)]
    )
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert column(result, "distance") == pytest.approx(
        np.choose(clusters, distances), abs=1e-9
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.98
    assert np.choose(clusters, distances).sum() <= 0.85 * points.var(
        axis=0
    ).sum() * len(points)

    saved_rows = sorted(spark.read.parquet(str(tmp_path / "clusters")).collect())
    assert [row.visits for row in saved_rows] == np.bincount(clusters).tolist()
    saved_centroids = [
        [share for _, share in sorted(row.mean_shares.items())] for row in saved_rows
    ]
    assert np.array(saved_centroids) == pytest.approx(centroids)


def test_clustering_empty_input_returns_no_rows(spark, empty_dir):
    assert JOBS["cluster_visits"](spark, empty_dir).isEmpty()
