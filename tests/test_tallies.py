"""Check that learners merge partial aggregates on executors and collect only derived results."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from tests.matrices import matrix_to_features, generate_baskets
from tilltrip.models import BoostedTrees, LogisticRegression, TripClassifier, training


@pytest.fixture
def fetched_bytes(monkeypatch):
    """Record the pickled size of each result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def tracking_collect(rdd):
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", tracking_collect)
    return sizes


def test_boosting_collects_splits_instead_of_histograms(spark, fetched_bytes):
    matrix = np.random.default_rng(0).integers(1, 10**6, (1_000, 10))
    features = matrix_to_features(spark, matrix, matrix[:, 2] > 500_000)
    trees = TripClassifier.fit(BoostedTrees(rounds=1), features).model.trees
    assert (trees.features[..., 0] == 2).all()
    assert 0 < sum(fetched_bytes) < 5_000


@pytest.mark.parametrize("fan_in", [2, 16])
def test_driver_and_executor_histogram_merges_produce_same_trees(
    spark, monkeypatch, fan_in
):
    features = matrix_to_features(spark, *generate_baskets(300, classes=4))
    learner = BoostedTrees(rounds=6)
    expected = TripClassifier.fit(learner, features).model.trees
    cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()

    monkeypatch.setattr(training, "MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr(training, "_BYTES_PER_PART", 16_000)
    monkeypatch.setattr(training, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(training, "MERGE_FAN_IN", fan_in)
    trees = TripClassifier.fit(learner, features).model.trees
    assert (trees.features == expected.features).all()
    assert (trees.thresholds == expected.thresholds).all()
    assert trees.leaves == pytest.approx(expected.leaves, abs=1e-7)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdd_count


def test_linear_fit_collects_single_aggregated_gradient(
    spark, monkeypatch, fetched_bytes
):
    monkeypatch.setattr(training, "MAX_TASK_ROWS", 1)
    df = matrix_to_features(spark, *generate_baskets(6)).rows.withColumnRenamed(
        "trip_type", "label"
    )
    wide_dataset = training.TrainingSet(df, 6, 10_000, 3)
    learner = LogisticRegression(max_passes=3)
    weights = learner.fit(wide_dataset).weights
    assert fetched_bytes[-1] < 1.1 * weights.nbytes

    monkeypatch.setattr(training, "MAX_FETCHED_BYTES", np.inf)
    assert (learner.fit(wide_dataset).weights == weights).all()
