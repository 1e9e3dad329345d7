"""Multiclass gradient-boosted trees with a softmax loss.

MLlib only supports binary boosting, and one-vs-rest would scan the data once per class, tree and
level. Here the executors aggregate gradient histograms for all classes in one pass per level,
merge them by class and select the splits. Every distinct feature value is a candidate threshold,
and leaf values are second-order steps (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilltrip.models.blocks import (
    INTERCEPT_FEATURE,
    SparseBlock,
    decode_run_keys,
    encode_run_keys,
)
from tilltrip.models.scoring import softmax, with_scores
from tilltrip.models.training import (
    ExampleBlock,
    CachedTrainingBlocks,
    PassAggregates,
    TrainingSet,
)

MAX_DEPTH = 8
# Number of rounds between updates of the cached margins. In between, each pass evaluates the
# newer trees on the fly, which is cheaper than caching margins every round.
ROUNDS_PER_UPDATE = 5
MIN_GAIN = 1e-6
# Splits within this tolerance are tied, so the lowest feature wins regardless of summation order.
_ROUNDING_TOLERANCE = 2e-6
# Sentinel for an unsplit node: tests the intercept feature against an unreachable threshold.
_NO_SPLIT = encode_run_keys(INTERCEPT_FEATURE, 2.0)


class TreeEnsemble(NamedTuple):
    """Complete binary trees, indexed by round and class, with nodes in level order.

    A row goes to the right child when its feature value is at least the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, block: SparseBlock) -> np.ndarray:
        """Sum each row's leaf values across rounds, per class."""
        margins = np.zeros((self.leaves.shape[1], block.size), np.float32)
        for start in range(0, len(self.leaves), ROUNDS_PER_UPDATE):
            features, thresholds, leaves = (
                array[start:][:ROUNDS_PER_UPDATE] for array in self
            )
            for values, leaf_ids in zip(
                leaves, _descend(block, encode_run_keys(features, thresholds))
            ):
                for margin, class_values, class_leaf_ids in zip(
                    margins, values, leaf_ids
                ):
                    margin += class_values.take(class_leaf_ids)
        return margins


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient-boosted trees model."""

    trees: TreeEnsemble
    gives_probabilities: ClassVar[bool] = True

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` column of class probabilities."""
        trees = self.trees
        return with_scores(
            df, lambda block: softmax(trees.margins(block).astype(float))
        )

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Return the number of ``splits`` for each ``feature_index`` used by the trees."""
        split_features = self.trees.features[self.trees.features != INTERCEPT_FEATURE]
        features, counts = np.unique(split_features, return_counts=True)
        return spark.createDataFrame(
            pa.table({"feature_index": features, "splits": counts})
        )

    def save(self, _path: str) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return {name: array.tolist() for name, array in self.trees._asdict().items()}

    @classmethod
    def load(
        cls, _spark: SparkSession, _path: str, document: dict[str, Any]
    ) -> BoostedModel:
        """Restore a model from the output of :meth:`save`."""
        features, thresholds, leaves = (
            np.array(document[name]) for name in TreeEnsemble._fields
        )
        return cls(TreeEnsemble(features, thresholds, leaves.astype(np.float32)))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting hyperparameters. Training does no sampling, so there is no seed.

    ``l2`` regularises leaf values, and each child of a split needs a Hessian sum of at least
    ``min_child_weight``. Leaf steps are clipped to ``max_step`` before applying the learning rate.
    """

    rounds: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    l2: float = 1.0
    min_child_weight: float = 1.0
    max_step: float = 10.0

    def __post_init__(self) -> None:
        positive_params = (
            self.rounds,
            self.depth,
            self.learning_rate,
            self.l2,
            self.max_step,
        )
        if min(positive_params) <= 0 or self.depth > MAX_DEPTH:
            raise ValueError(
                f"Boosting needs positive settings and a depth up to {MAX_DEPTH}"
            )

    def fit(self, training: TrainingSet) -> BoostedModel:
        """Fit one tree per class in each boosting round."""
        candidates = training.split_candidates()
        shape = (self.rounds, training.class_count)
        splits = np.full((*shape, 2**self.depth - 1), _NO_SPLIT)
        leaves = np.zeros((*shape, 2**self.depth), np.float32)
        round_bytes = training.class_count * 2 ** (self.depth - 1) * candidates.nbytes

        def get_trees(rounds: slice) -> TreeEnsemble:
            return TreeEnsemble(*decode_run_keys(splits[rounds]), leaves[rounds])

        with CachedTrainingBlocks(training) as blocks:
            for round_idx in range(self.rounds):
                cached_rounds = round_idx - round_idx % ROUNDS_PER_UPDATE
                if cached_rounds == round_idx > 0:
                    blocks.update(
                        _compute_margins,
                        *get_trees(
                            slice(cached_rounds - ROUNDS_PER_UPDATE, cached_rounds)
                        ),
                    )
                new_trees = get_trees(slice(cached_rounds, round_idx))
                with PassAggregates(
                    blocks, training.class_count, round_bytes
                ) as histograms:
                    for width in 2 ** np.arange(self.depth):
                        histograms.add(
                            _compute_histograms,
                            candidates,
                            splits[round_idx, :, : width - 1],
                            *new_trees,
                        )
                        results = histograms.conclude(
                            _find_best_splits,
                            candidates,
                            self.l2,
                            self.min_child_weight,
                        )
                        best_splits, steps = map(np.concatenate, zip(*results))
                        splits[round_idx, :, width - 1 : 2 * width - 1] = best_splits
                leaves[round_idx] = self.learning_rate * steps.clip(
                    -self.max_step, self.max_step
                )
        return BoostedModel(get_trees(slice(None)))


def _find_best_splits(
    levels: list[np.ndarray], candidates: np.ndarray, l2: float, min_child_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split of each node on the deepest level, and its children's Newton steps.

    ``levels`` holds the :func:`_compute_histograms` output for a subset of classes, from the root
    down. The real parts of a histogram are gradient sums and the imaginary parts are Hessian sums.
    """

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (np.abs(sums.imag) + l2)

    histogram = levels[0]
    for right_children in levels[1:]:
        siblings = np.stack([histogram - right_children, right_children], axis=2)
        histogram = siblings.reshape(len(histogram), -1, len(candidates))

    # The first candidate is the intercept feature, so its bin holds the node totals.
    totals = histogram[..., :1]
    cumulative = histogram.cumsum(axis=-1)
    features, _ = decode_run_keys(candidates)
    right = cumulative - (cumulative - histogram).take(
        features.searchsorted(features), axis=-1
    )
    left = totals - right
    scores = structure_score(left) + structure_score(right)
    scores[np.minimum(left.imag, right.imag) < min_child_weight] = 0
    tie_threshold = scores.max(axis=-1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
    best_idx = (scores >= tie_threshold).argmax(axis=-1)
    should_split = (tie_threshold - structure_score(totals))[..., 0] > MIN_GAIN
    right = (
        np.take_along_axis(right, best_idx[..., None], axis=-1)
        * should_split[..., None]
    )
    children = np.concatenate([totals - right, right], axis=-1).reshape(
        len(histogram), -1
    )
    steps = -children.real / (np.abs(children.imag) + l2)
    return np.where(should_split, candidates[best_idx], _NO_SPLIT), steps


def _compute_margins(examples: ExampleBlock, *newer: np.ndarray) -> np.ndarray:
    """Add the cached margins to those of the ``newer`` trees, given as ``TreeEnsemble`` fields."""
    return examples.state + TreeEnsemble(*newer).margins(examples.block)


def _descend(block: SparseBlock, splits: np.ndarray) -> np.ndarray:
    """Route rows through each tree's ``splits`` and return their node index on the next level."""
    unique_splits, split_ids = np.unique(splits, return_inverse=True)
    goes_right = block.at_least(*decode_run_keys(unique_splits))
    split_ids = split_ids.reshape(splits.shape)
    node_ids = np.zeros((*splits.shape[:-1], block.size), np.uint8)
    for level in range(splits.shape[-1].bit_length()):
        child_ids = node_ids + node_ids
        for node in range(2**level):
            child_ids += (
                (node_ids == node) & goes_right[split_ids[..., 2**level - 1 + node]]
            ).view(np.uint8)
        node_ids = child_ids
    return node_ids


def _compute_histograms(
    examples: ExampleBlock, candidates: np.ndarray, top: np.ndarray, *newer: np.ndarray
) -> np.ndarray:
    """Sum gradients and Hessians by class, node below the ``top`` splits, and split candidate.

    Both are packed into one complex number so a single scatter-add accumulates them. Below the root
    only right children are summed: left children hold most rows and are derived by subtraction from
    the parent. A single node needs no scatter-add, since each candidate's entries are contiguous.
    """
    block = examples.block
    weights = examples.weights.astype(float)
    run_bins = candidates.searchsorted(encode_run_keys(block.features, block.values))
    rows = block.rows.astype(np.intp)
    bins = block.per_entry(run_bins)
    histograms = np.zeros((len(top), top.shape[-1] // 2 + 1, len(candidates)), complex)
    derivatives = np.empty(block.size, complex)
    by_class = zip(softmax(_compute_margins(examples, *newer)), _descend(block, top))
    for label, (probs, node_ids) in enumerate(by_class):
        masked_weights = weights * (node_ids & 1) if top.size else weights
        np.multiply(
            probs - (examples.labels == label), masked_weights, out=derivatives.real
        )
        np.multiply(2 * probs * (1 - probs), masked_weights, out=derivatives.imag)
        if histograms.shape[1] == 1:
            histograms[label, 0, run_bins] = np.add.reduceat(
                derivatives.take(rows), block.starts[:-1]
            )
            continue
        right_entries = np.flatnonzero((node_ids & 1).view(bool).take(rows))
        right_rows = rows.take(right_entries)
        flat_bins = (node_ids >> 1).take(right_rows).astype(np.intp) * len(
            candidates
        ) + bins.take(right_entries)
        np.add.at(
            histograms[label].reshape(-1), flat_bins, derivatives.take(right_rows)
        )
    return histograms
