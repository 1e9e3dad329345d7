"""Check the linear models against MLlib and against their objective functions."""

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.sql import functions as F

from tests.matrices import (
    matrix_to_features,
    features_to_matrix,
    column,
    generate_baskets,
    softmax,
)
from tilltrip.models import LinearSvm, LogisticRegression, TripClassifier
from tilltrip.operators.vocabulary import FeatureSet
from tilltrip.plans.features import get_visit_features
from tilltrip.plans.training import logistic_department_weights


def add_intercept_column(matrix):
    return np.column_stack([matrix, np.ones(len(matrix))])


def logistic_objective(weights, matrix, labels):
    margins = add_intercept_column(matrix) @ weights.T
    losses = (
        np.logaddexp.reduce(margins, axis=1) - margins[np.arange(len(labels)), labels]
    )
    return losses.sum() + (weights[:, :-1] ** 2).sum() / 2


def minimize_with_newton(matrix, labels):
    """Return the minimum logistic objective, using damped Newton steps with the full Hessian."""
    design = add_intercept_column(matrix)
    one_hot = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((one_hot.shape[1], design.shape[1]))
    penalty = np.tile(np.append(np.ones(matrix.shape[1]), 1e-9), len(weights))
    for _ in range(40):
        probs = softmax(design @ weights.T)
        gradient = ((probs - one_hot).T @ design).ravel() + penalty * weights.ravel()
        jacobian = probs[:, :, None] * (np.eye(len(weights)) - probs[:, None, :])
        hessian = np.block(
            [[design.T * pair @ design for pair in pairs] for pairs in jacobian.T]
        )
        step = np.linalg.solve(hessian + np.diag(penalty), gradient).reshape(
            weights.shape
        )
        candidates = [weights - step / 2**n for n in range(12)]
        weights = min(candidates, key=lambda w: logistic_objective(w, matrix, labels))
        if gradient @ step.ravel() < 1e-6:
            break
    return logistic_objective(weights, matrix, labels)


def test_logistic_regression_matches_mllib(spark):
    matrix, labels = generate_baskets(400)
    matrix[:100] = matrix[0]
    features = matrix_to_features(spark, matrix, labels)
    weights = TripClassifier.fit(
        LogisticRegression(tolerance=1e-10), features
    ).model.weights
    mllib_model = classification.LogisticRegression(
        labelCol="trip_type", regParam=1 / 400, standardization=False, tol=1e-10
    ).fit(features.as_vectors())
    assert weights[:, :-1] == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=1e-3
    )
    assert weights[:, -1] == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=1e-3
    )


@pytest.mark.parametrize("units", [3_000, 3_000_000])
def test_logistic_regression_reaches_minimum_with_outlier_visits(spark, units):
    matrix, labels = generate_baskets(400)
    matrix[:3], labels[:3] = matrix[:3] * units, (labels[:3] + 1) % 3
    classifier = TripClassifier.fit(
        LogisticRegression(), matrix_to_features(spark, matrix, labels)
    )
    objective = logistic_objective(classifier.model.weights, matrix, labels)
    assert objective <= 1.01 * minimize_with_newton(matrix, labels)


def test_department_weights_are_within_one_percent_of_minimum_objective(
    spark, small_dir
):
    features = get_visit_features(spark, small_dir, FeatureSet.DEPARTMENT)
    matrix, trip_types = features_to_matrix(features.labelled, features.space.size)
    classes, labels = np.unique(trip_types, return_inverse=True)
    lookup = {
        row[:3]: row.weight
        for row in logistic_department_weights(spark, small_dir).collect()
    }
    terms = [
        (term.kind, term.feature) for term in features.space.terms(spark).collect()
    ]
    terms.append(("intercept", "intercept"))
    weights = np.array(
        [[lookup[trip_type, *term] for term in terms] for trip_type in classes]
    )
    assert weights.size == len(lookup)
    assert weights[:, -1].sum() == pytest.approx(0, abs=1e-9)
    assert logistic_objective(weights, matrix, labels) <= 1.01 * minimize_with_newton(
        matrix, labels
    )


def test_svm_reaches_mllib_hinge_objective(spark):
    matrix, labels = generate_baskets(400)
    labels[::5] = 1
    features = matrix_to_features(spark, matrix, labels)
    classifier = TripClassifier.fit(LinearSvm(), features)
    mllib_model = classification.LinearSVC(
        regParam=1e-3, standardization=False, maxIter=40
    ).fit(
        features.as_vectors()
        .coalesce(1)
        .withColumn("label", (F.col("trip_type") == 1).cast("int"))
    )

    def hinge_objective(weights):
        slack = 1 - np.where(labels == 1, 1, -1) * (
            add_intercept_column(matrix) @ weights
        )
        return np.maximum(slack, 0).mean() + 1e-3 * (weights[:-1] ** 2).sum() / 2

    weights = classifier.model.weights
    mllib_weights = np.append(mllib_model.coefficients, mllib_model.intercept)
    assert hinge_objective(weights[1]) <= 1.01 * hinge_objective(mllib_weights)
    margins = column(classifier.predict(features), "margins")
    assert margins == pytest.approx(add_intercept_column(matrix) @ weights.T)


def test_unconverged_fit_logs_warning_and_persists_converged_flag(
    spark, tmp_path, caplog
):
    features = matrix_to_features(spark, *generate_baskets(100))
    assert (
        TripClassifier.fit(LogisticRegression(), features).model.converged
        and not caplog.text
    )
    TripClassifier.fit(LogisticRegression(max_passes=3), features).save(
        spark, str(tmp_path)
    )
    assert "used all 3 passes" in caplog.text
    assert not TripClassifier.load(spark, str(tmp_path)).model.converged
