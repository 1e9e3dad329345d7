"""Test calibration against a slow first-order reference optimizer."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.matrices import column, softmax
from tilltrip.models.calibration import Calibration
from tilltrip.session import materialize


def mean_loss(margins, labels, slope, offsets):
    logits = slope * margins + offsets
    return (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    ).mean()


def reference_min_loss(margins, labels):
    """Minimize the loss by alternating slope bisection with iterative scaling of class offsets."""
    one_hot = np.eye(margins.shape[1])[labels]
    offsets = np.zeros(margins.shape[1])
    for _ in range(40):
        low, high = -50, 50
        for _ in range(60):
            slope = (low + high) / 2
            is_increasing = (
                (softmax(slope * margins + offsets) - one_hot) * margins
            ).sum() > 0
            low, high = (low, slope) if is_increasing else (slope, high)
        offsets += np.log(
            one_hot.sum(axis=0) / softmax(slope * margins + offsets).sum(axis=0)
        )
    return mean_loss(margins, labels, slope, offsets)


def fit_and_calibrate(spark, margins, labels):
    rows = [
        (n, row.tolist(), int(label))
        for n, (row, label) in enumerate(zip(margins, labels))
    ]
    visits_df = spark.createDataFrame(
        rows, "visit_id long, margins array<double>, label int"
    )
    visits_df = materialize(visits_df.coalesce(2))
    fitted = Calibration.fit(visits_df, margins.shape[1])
    return fitted, column(
        visits_df.withColumn("p", fitted.probabilities(F.col("margins"))), "p"
    )


@pytest.mark.parametrize("huge_visit", [0, 1e9, -1e9, -300], ids="{:g}".format)
def test_fit_minimizes_loss_even_with_outlier_margin(spark, huge_visit):
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(600, 4))
    labels = (1.7 * margins + [0, 1, -2, 0.5] + rng.gumbel(size=(600, 4))).argmax(
        axis=1
    )
    margins[0, labels[0]] = huge_visit
    fitted, probabilities = fit_and_calibrate(spark, margins, labels)
    assert mean_loss(margins, labels, *fitted) <= reference_min_loss(
        margins, labels
    ) * (1 + 1e-4)
    assert probabilities == pytest.approx(
        softmax(fitted.slope * margins + fitted.offsets)
    )


def test_handles_separable_margins_constant_margins_and_single_class(spark):
    labels = np.array([0, 1, 1, 1])
    assert fit_and_calibrate(spark, np.eye(2)[labels], labels)[1] == pytest.approx(
        np.eye(2)[labels]
    )
    assert fit_and_calibrate(spark, np.ones((4, 2)), labels)[1][0] == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )
    assert fit_and_calibrate(spark, np.ones((2, 1)), [0, 0])[1].tolist() == [[1], [1]]
