"""Multinomial logistic regression and one-vs-rest linear support vector classifiers.

Executors aggregate the loss and gradient for all classes in one pass, and L-BFGS updates the
weights. MLlib's SVM would repeat every pass for each class. Its logistic regression needs hundreds
of passes if any visit is very large, and can terminate early when a trial step's loss overflows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilltrip.models.descent import LbfgsOptimizer
from tilltrip.models.scoring import softmax, with_scores
from tilltrip.models.training import (
    ExampleBlock,
    CachedTrainingBlocks,
    PassAggregates,
    TrainingSet,
)

log = logging.getLogger(__name__)

# Maps margins and one-hot labels, both shaped (classes, rows), to row losses and margin gradients.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Half-width of the hinge's smoothed region. Smoothing adds at most a quarter of this to a loss.
HINGE_SMOOTHING = 0.05
FIRST_STAGE_UNITS = 256.0
_STAGE_GROWTH_FACTOR = 8
_EARLY_STAGE_TOLERANCE_FACTOR = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier. ``weights`` has a row per class: feature weights, then the intercept.

    ``converged`` is false if the fit reached its pass limit before converging.
    """

    weights: np.ndarray
    gives_probabilities: bool
    converged: bool = True

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` column with class probabilities, or raw margins if there are none."""
        weights = self.weights
        activation = softmax if self.gives_probabilities else np.asarray
        return with_scores(df, lambda block: activation(block.times(weights)))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``weight`` by ``label`` and ``feature_index``. The highest index is the intercept."""
        labels, features = np.indices(self.weights.shape, np.int32).reshape(2, -1)
        columns = {
            "label": labels,
            "feature_index": features,
            "weight": self.weights.ravel(),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, _path: str) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict."""
        return vars(self) | {"weights": self.weights.tolist()}

    @classmethod
    def load(
        cls, _spark: SparkSession, _path: str, document: dict[str, Any]
    ) -> LinearModel:
        """Restore a model from the dict returned by :meth:`save`."""
        return cls(**document | {"weights": np.array(document["weights"])})


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises the summed log loss plus ``l2`` times half the sum of squared weights.

    Training stops after ``max_passes``, or when a step's relative improvement is below ``tolerance``.
    """

    l2: float = 1.0
    max_passes: int = 500
    tolerance: float = 2e-5

    def fit(self, training: TrainingSet) -> LinearModel:
        """Fit all classes jointly. Weights and intercepts are centred to sum to 0 across classes."""
        weights, converged = _fit_weights(
            training, _log_loss, self.l2, self.max_passes, self.tolerance
        )
        return LinearModel(weights - weights.mean(axis=0), True, converged)


@dataclass(frozen=True)
class LinearSvm:
    """Minimises, per class, the mean hinge loss plus ``l2`` times half the sum of squared weights.

    Training stops after ``max_passes``, or when a step's relative improvement is below ``tolerance``.
    """

    l2: float = 1e-3
    max_passes: int = 500
    tolerance: float = 1e-4

    def fit(self, training: TrainingSet) -> LinearModel:
        """Fit one-vs-rest classifiers. The model outputs margins, not probabilities."""
        penalty = self.l2 * training.visits
        weights, converged = _fit_weights(
            training, _hinge_loss, penalty, self.max_passes, self.tolerance
        )
        return LinearModel(weights, False, converged)


def _log_loss(margins: np.ndarray, is_own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shifted = margins - margins.max(axis=0)
    exp_margins = np.exp(shifted)
    total = exp_margins.sum(axis=0)
    return np.log(total) - (shifted * is_own).sum(axis=0), exp_margins / total - is_own


def _hinge_loss(
    margins: np.ndarray, is_own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    signs = 2.0 * is_own - 1
    violation = 1 - signs * margins
    slope = np.clip((violation + HINGE_SMOOTHING) / (2 * HINGE_SMOOTHING), 0, 1)
    losses = slope * (violation + HINGE_SMOOTHING * (1 - slope))
    return losses.sum(axis=0), -signs * slope


def _sum_row_units(examples: ExampleBlock) -> np.ndarray:
    """Return the total units per row. Training caches the result as the block's state."""
    block = examples.block
    return np.bincount(block.rows, block.per_entry(block.values))


def _max_row_units(examples: ExampleBlock) -> np.ndarray:
    return _sum_row_units(examples).max()


def _sum_class_units(examples: ExampleBlock, shape: tuple[int, int]) -> np.ndarray:
    """Sum a block's units by class and feature, using the first stage's row scaling."""
    is_own = examples.labels == np.arange(shape[0])[:, None]
    row_scale = np.minimum(FIRST_STAGE_UNITS / examples.state, 1)
    return examples.block.transposed_times(
        is_own * (row_scale * examples.weights), shape[1]
    )


def _loss_and_gradient(
    examples: ExampleBlock, loss: Loss, weights: np.ndarray, stage_units: float
) -> np.ndarray:
    """Return a block's flattened gradient with its loss appended."""
    block = examples.block
    row_scale = np.minimum(stage_units / examples.state, 1)
    is_own = examples.labels == np.arange(len(weights))[:, None]
    losses, margin_gradients = loss(block.times(weights) * row_scale, is_own)
    gradient = block.transposed_times(
        margin_gradients * (row_scale * examples.weights), weights.shape[1]
    )
    return np.append(gradient, losses @ examples.weights)


def _fit_weights(
    training: TrainingSet, loss: Loss, l2: float, max_passes: int, tolerance: float
) -> tuple[np.ndarray, bool]:
    """Minimise the summed loss plus penalty. Return the weights and whether the fit converged.

    A very large visit makes the objective so ill-conditioned that optimising from zero stalls. Early
    stages scale such visits down to a progressively higher cap, and the last stage is unscaled.
    """
    shape = (training.class_count, training.feature_count + 1)
    penalty = np.append(np.full(training.feature_count, l2), 0)
    with CachedTrainingBlocks(training) as blocks:

        def objective(
            stage_units: float, weights: np.ndarray
        ) -> tuple[float, np.ndarray]:
            with PassAggregates(blocks, weights.size + 1, weights.nbytes) as aggregates:
                aggregates.add(_loss_and_gradient, loss, weights, stage_units)
                sums = np.concatenate(aggregates.conclude(sum))
            value = sums[-1] + np.sum(penalty * weights**2) / 2
            return value, sums[:-1].reshape(shape) + penalty * weights

        max_units = blocks.total(_max_row_units, merge=np.maximum)
        blocks.update(_sum_row_units)
        # Precondition with smaller steps for frequent features. This does not change the minimum.
        class_units = blocks.total(_sum_class_units, shape)
        optimizer = LbfgsOptimizer(
            1 / ((class_units + class_units.mean(axis=0)) / 2 + np.maximum(penalty, 1))
        )
        stage_units, remaining_passes = FIRST_STAGE_UNITS, max_passes
        while stage_units < max_units and remaining_passes > 1:
            stage_objective, stage_tolerance = (
                partial(objective, stage_units),
                _EARLY_STAGE_TOLERANCE_FACTOR * tolerance,
            )
            remaining_passes -= optimizer.minimise(
                stage_objective, remaining_passes // 2, stage_tolerance
            )
            stage_units *= _STAGE_GROWTH_FACTOR
        remaining_passes -= optimizer.minimise(
            partial(objective, np.inf), remaining_passes, tolerance
        )
    if remaining_passes <= 0:
        log.warning(
            "The fit used all %d passes and may be short of the minimum", max_passes
        )
    return optimizer.point, remaining_passes > 0
