"""Conversions between dense NumPy matrices and sparse visit features, and a stub learner."""

from dataclasses import dataclass, field

import numpy as np

from tilltrip.models.linear import LinearModel
from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.schemas import WEEKDAYS

FEATURES_SCHEMA = (
    "visit_id bigint, trip_type int, indices array<int>, units array<bigint>"
)


@dataclass(frozen=True)
class RecordingLearner:
    """Stub learner that predicts uniform probabilities and records each fit's visit IDs."""

    shown: list = field(default_factory=list, compare=False)

    def fit(self, training):
        self.shown.append({row.visit_id for row in training.rows.collect()})
        return LinearModel(
            np.zeros((training.class_count, training.feature_count + 1)), True
        )


def generate_baskets(num_visits, width=12, classes=3, seed=0):
    """Return a matrix of unit counts (0 to 8) and its labels.

    Each class has a higher Poisson rate on its own subset of features.
    """
    rng = np.random.default_rng(seed)
    labels = rng.integers(classes, size=num_visits)
    rates = 0.3 + 1.2 * (np.arange(width) % classes == labels[:, None])
    return np.minimum(rng.poisson(rates), 8), labels


def matrix_to_features(spark, matrix, trip_types):
    """Convert a dense matrix to visit features, using the row index as the visit ID.

    The last seven columns are treated as the one-hot weekday columns.
    """
    rows = [
        (
            n,
            None if label is None else int(label),
            row.nonzero()[0].tolist(),
            row[row > 0].tolist(),
        )
        for n, (row, label) in enumerate(zip(matrix, trip_types))
    ]
    space = FeatureSpace(
        FeatureSet.FINELINE, tuple(range(matrix.shape[1] - len(WEEKDAYS)))
    )
    return VisitFeatures(
        spark.createDataFrame(rows, FEATURES_SCHEMA), space
    ).materialized()


def features_to_matrix(df, width):
    """Collect feature rows into a dense matrix and an array of trip types, sorted by visit ID."""
    visits = sorted(df.select("visit_id", "trip_type", "indices", "units").collect())
    matrix = np.zeros((len(visits), width))
    for matrix_row, visit in zip(matrix, visits):
        matrix_row[visit.indices] = visit.units
    return matrix, np.array([visit.trip_type for visit in visits])


def column(df, name):
    """Collect one column into a NumPy array, sorted by visit ID."""
    return np.array(
        [value for _, value in sorted(df.select("visit_id", name).collect())]
    )


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def mean_log_loss(probabilities, labels):
    return -np.log(
        np.maximum(probabilities[np.arange(len(labels)), labels], 1e-15)
    ).mean()


def entropy(labels):
    proportions = np.unique(labels, return_counts=True)[1] / len(labels)
    return -(proportions * np.log(proportions)).sum()
