"""Test behaviour common to all classifiers: class labels, persistence, validation and metrics."""

import math

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, assert_rows_equal
from tests.matrices import matrix_to_features, column, generate_baskets
from tilltrip.models import (
    BoostedTrees,
    LinearSvm,
    LogisticRegression,
    RandomForest,
    TripClassifier,
)

LEARNERS = [
    BoostedTrees(rounds=8, learning_rate=0.5),
    RandomForest(trees=16),
    LogisticRegression(),
    LinearSvm(max_passes=20),
]
parametrize_learners = pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda x: type(x).__name__
)


@parametrize_learners
def test_predicts_unseen_visits_identically_after_reload(spark, tmp_path, learner):
    matrix, labels = generate_baskets(900)
    matrix[-1] = 0
    trip_types = np.array([25, 999, 8])[labels]
    features = matrix_to_features(spark, matrix, [*trip_types[:600], *[None] * 300])
    fitted = TripClassifier.fit(learner, features)
    fitted.save(spark, str(tmp_path))
    reloaded = TripClassifier.load(spark, str(tmp_path))

    assert reloaded.classes == fitted.classes == (8, 25, 999)
    assert collect_sorted_rows(reloaded.predict(features)) == collect_sorted_rows(
        fitted.predict(features)
    )
    assert (column(reloaded.predict(features), "predicted_type") == trip_types)[
        600:
    ].mean() > 0.85


@parametrize_learners
def test_fits_on_single_labelled_visit_with_all_zero_features(spark, learner):
    features = matrix_to_features(spark, np.array([[0] * 8, [1] * 8]), [5, None])
    predictions_df = TripClassifier.fit(learner, features).predict(features)
    assert_rows_equal(
        predictions_df.select("visit_id", "predicted_type"), [(0, 5), (1, 5)]
    )


def test_raises_on_missing_labels_column_mismatch_and_partially_saved_model(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="no labelled visits"):
        TripClassifier.fit(
            BoostedTrees(), matrix_to_features(spark, np.ones((1, 8), int), [None])
        )
    classifier = TripClassifier.fit(
        BoostedTrees(rounds=1), matrix_to_features(spark, *generate_baskets(20))
    )
    with pytest.raises(ValueError, match="other columns"):
        classifier.predict(matrix_to_features(spark, *generate_baskets(20, width=13)))
    classifier.save(spark, str(tmp_path / "whole"))
    (tmp_path / "classifier.json").write_text(
        (tmp_path / "whole/classifier.json").read_text()[:99]
    )
    with pytest.raises(FileNotFoundError, match="no completely saved classifier"):
        TripClassifier.load(spark, str(tmp_path))
