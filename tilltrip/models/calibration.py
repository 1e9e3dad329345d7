"""Probability calibration for models that only output margins.

Probabilities are ``softmax(slope * margins + offsets)``, with one offset per class. The log loss
is convex in these parameters and is minimised by Newton's method on sums aggregated in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.arrays import as_shares, literal_array
from tilltrip.models.linear import LinearModel
from tilltrip.models.scoring import softmax
from tilltrip.operators.sums import sum_over_batches

# Very large visits have extreme margins, and Newton converges slowly from a badly scaled slope.
_INITIAL_SLOPES = np.concatenate(
    [[0], 4.0 ** np.arange(-20, 5), -(4.0 ** np.arange(-20, 5))]
)
# Line search step sizes, all evaluated in a single pass.
_STEP_SIZES = 2.0 ** np.array([0, 1, 2, 4, -1, -2, -4, -7, -11, -16, -22, -30])
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-7


class Calibration(NamedTuple):
    """A ``slope`` shared by all margins, and per-class ``offsets`` that sum to 0."""

    slope: float
    offsets: tuple[float, ...]

    @classmethod
    def fit(cls, held_out: DataFrame, classes: int) -> Calibration:
        """Minimise the log loss on materialized rows with ``margins`` and a zero-based ``label``.

        The margins must be out-of-sample, or the probabilities will be overconfident. If the
        classes are perfectly separable, fitting stops once the loss is close to 0.
        """
        df = held_out.select("margins", "label")
        num_params = classes + 1

        def find_best_point(points: np.ndarray) -> tuple[np.ndarray, float]:
            losses = sum_over_batches(
                df, partial(_compute_log_losses, points), (len(points),)
            )
            return points[losses.argmin()], losses.min()

        point, loss = find_best_point(np.outer(_INITIAL_SLOPES, np.eye(num_params)[0]))
        for _ in range(_MAX_ITERATIONS):
            gradient, *hessian = sum_over_batches(
                df,
                partial(_compute_gradient_and_hessian, point),
                (num_params + 1, num_params),
            )
            step = _newton_step(gradient, np.array(hessian))
            new_point, new_loss = find_best_point(point + np.outer(_STEP_SIZES, step))
            if new_loss >= loss - _TOLERANCE * max(loss, 1):
                break
            point, loss = new_point, new_loss
        return cls(float(point[0]), tuple((point[1:] - point[1:].mean()).tolist()))

    def probabilities(self, margins: Column) -> Column:
        """Convert an array column of margins to calibrated probabilities."""
        offsets = literal_array(self.offsets, "double")
        logits = F.zip_with(
            margins, offsets, lambda margin, offset: self.slope * margin + offset
        )
        max_logits = F.array_repeat(F.array_max(logits), len(self.offsets))
        return as_shares(
            F.zip_with(
                logits, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
            ),
            "double",
        )


@dataclass(frozen=True)
class CalibratedModel:
    """A linear model whose ``margins`` are calibrated to probabilities."""

    margins: LinearModel
    calibration: Calibration
    gives_probabilities: ClassVar[bool] = True

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` column of class probabilities."""
        probabilities = self.calibration.probabilities(F.col("scores"))
        return self.margins.score(df).withColumn("scores", probabilities)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients of the underlying linear model."""
        return self.margins.coefficients(spark)

    def save(self, path: str) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return {"margins": self.margins.save(path), **self.calibration._asdict()}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> CalibratedModel:
        """Restore a model from the output of :meth:`save`."""
        calibration = Calibration(document["slope"], tuple(document["offsets"]))
        return cls(LinearModel.load(spark, path, document["margins"]), calibration)


def _margins_and_labels(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return margins minus the true-class margin, and one-hot labels, indexed by class and row."""
    margins = pc.list_flatten(batch["margins"]).to_numpy().reshape(len(batch), -1).T
    one_hot = batch["label"].to_numpy() == np.arange(len(margins))[:, None]
    return margins - (margins * one_hot).sum(axis=0), one_hot


def _compute_log_losses(points: np.ndarray, batch: pa.Table) -> np.ndarray:
    """Return the batch's total log loss at each point ``[slope, *offsets]``."""
    margins, one_hot = _margins_and_labels(batch)

    def loss(point: np.ndarray) -> float:
        logits = point[0] * margins + point[1:, None]
        logits -= logits.max(axis=0)
        return np.log(np.exp(logits).sum(axis=0)).sum() - logits[one_hot].sum()

    return np.array([*map(loss, points)])


def _compute_gradient_and_hessian(point: np.ndarray, batch: pa.Table) -> np.ndarray:
    """Return the gradient of the batch's total log loss, stacked on top of its Hessian."""
    margins, one_hot = _margins_and_labels(batch)
    probs = softmax(point[0] * margins + point[1:, None])
    expected_margin = (probs * margins).sum(axis=0)
    weighted_deviations = probs * (margins - expected_margin)
    gradient = np.append(expected_margin.sum(), (probs - one_hot).sum(axis=1))
    slope_hessian = np.append(
        (weighted_deviations * (margins - expected_margin)).sum(),
        weighted_deviations.sum(axis=1),
    )
    offset_hessian = np.diag(probs.sum(axis=1)) - probs @ probs.T
    return np.vstack(
        [gradient, slope_hessian, np.column_stack([slope_hessian[1:], offset_hessian])]
    )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve by least squares: softmax is shift-invariant, so the Hessian is singular."""
    scale = 1 / np.sqrt(np.maximum(hessian.diagonal(), _TOLERANCE**2))
    return (
        -scale
        * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient, 1e-10)[0]
    )
