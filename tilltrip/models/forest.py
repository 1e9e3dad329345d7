"""Random forests trained level by level from split statistics aggregated in Spark.

The method follows Panda et al., "PLANET" (2009). The training rows stay in their blocks, and each
tree has its own bootstrap sample. At each level, every block computes class counts per frontier
node, sampled feature and value. The counts are shuffled by node, and the reduce tasks select the
splits. Only the split decisions are collected to the driver.

The size of a deep tree scales with the data, so trees are trained in batches of bounded size. Each
tree's randomness depends only on its index and the seed, so batching does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tilltrip.models import forest_levels
from tilltrip.models.blocks import INTERCEPT_FEATURE, decode_run_keys
from tilltrip.models.forest_levels import RETRY, SplitDecisions
from tilltrip.models.forest_model import (
    ForestModel,
    ForestNodes,
    StoredForest,
    normalize_votes,
)
from tilltrip.models.training import BLOCK_ROWS, CachedTrainingBlocks, TrainingSet
from tilltrip.session import new_scratch_path, release_unused
from tilltrip.tasks import lengths_to_offsets, concat_ranges, splitmix64_hash

MAX_DEPTH = 30
# Maximum (tree, visit) pairs per batch, which corresponds to about 50 MB of trees.
MAX_TREE_VISITS_PER_BATCH = 10_000_000
# Maximum (tree, feature) pairs per batch, since a gain is stored for each pair.
_MAX_TREE_FEATURES_PER_BATCH = 4_000_000
# Feature sampling rate multiplier for a node with no valid split. Its descendants inherit the rate.
_RETRY_FACTOR = 4
_ROWS_PER_PART = 500_000
# Processing a row for this many trees costs about as much as one row in another learner's pass.
_TREES_PER_COST_UNIT = 16


@dataclass(frozen=True)
class RandomForest:
    """Random forest hyperparameters. Each split samples sqrt(feature count) features on average.

    A single tree must fit in memory, so the forest is fitted on at most ``max_visits`` labelled
    visits, sampled by a seeded hash of their ids. The number of trees is not limited by memory.
    """

    trees: int = 50
    max_depth: int = MAX_DEPTH
    seed: int = 0
    max_visits: int = 500_000

    def __post_init__(self) -> None:
        if min(self.trees, self.max_visits) < 1 or min(self.seed, self.max_depth) < 0:
            raise ValueError(
                "A forest needs trees and visits, and no negative seed or depth"
            )

    def fit(self, training: TrainingSet) -> ForestModel | StoredForest:
        """Train all trees, writing them to shared scratch storage if they span multiple batches."""
        batches = self.batches(training)
        if self.batches_filled(training) <= 1:
            (model,) = batches
            return model
        return StoredForest.of(
            batches, new_scratch_path(training.rows.sparkSession, "forest")
        )

    def score_while_growing(
        self, training: TrainingSet, df: DataFrame, tree_counts: Collection[int]
    ) -> dict[int, DataFrame]:
        """Map each ``n`` in ``tree_counts`` to ``df`` with ``scores`` from the first ``n`` trees.

        Each batch adds its votes right after training and is discarded, so no forest is persisted.
        """
        votes_by_tree_count, num_trained = {}, 0
        for batch in self.batches(training):
            for tree_count in tree_counts:
                if num_trained < tree_count < num_trained + batch.trees:
                    votes_by_tree_count[tree_count] = batch.first(
                        tree_count - num_trained
                    ).add_votes(df)
            num_trained += batch.trees
            df = batch.add_votes(df)
            if num_trained in tree_counts:
                votes_by_tree_count[num_trained] = df
            del batch
        return {
            tree_count: normalize_votes(votes_df)
            for tree_count, votes_df in votes_by_tree_count.items()
        }

    def batches_filled(self, training: TrainingSet) -> float:
        """Return the fractional number of batches needed to train all trees."""
        # A shallow tree is small, but a task still holds state for every row of a block per tree.
        num_visits = min(
            training.visits, self.max_visits, max(2**self.max_depth, BLOCK_ROWS)
        )
        fractions = (
            num_visits / MAX_TREE_VISITS_PER_BATCH,
            training.feature_count / _MAX_TREE_FEATURES_PER_BATCH,
        )
        return self.trees * max(fractions)

    def batches(self, training: TrainingSet) -> Iterator[ForestModel]:
        """Train and yield batches of trees in order, without retaining them."""
        num_batches = min(math.ceil(self.batches_filled(training)), self.trees)
        training = training.sampled(self.max_visits, self.seed)
        candidates = training.split_candidates()
        with CachedTrainingBlocks(
            training, math.ceil(self.trees / num_batches / _TREES_PER_COST_UNIT)
        ) as blocks:
            for tree_ids in np.array_split(
                np.arange(self.trees, dtype=np.uint64), num_batches
            ):
                if tree_ids[0]:
                    release_unused(training.rows.sparkSession)
                yield self._grow(tree_ids, blocks, candidates, training)

    def _grow(
        self,
        tree_ids: np.ndarray,
        blocks: CachedTrainingBlocks,
        candidates: np.ndarray,
        training: TrainingSet,
    ) -> ForestModel:
        """Train the given trees together, with one pass over the data per level."""
        sc = training.rows.sparkSession.sparkContext
        num_trees = len(tree_ids)
        frontier = _Frontier(
            trees=np.arange(num_trees),
            depths=np.zeros(num_trees, int),
            seeds=splitmix64_hash(
                tree_ids + splitmix64_hash(np.array([self.seed + 1], np.uint64))
            ),
            rates=np.full(num_trees, training.feature_count**-0.5),
        )
        num_partitions = max(
            blocks.tasks, training.visits * num_trees // _ROWS_PER_PART
        )
        blocks.update(
            forest_levels.plant,
            candidates,
            _draw_bootstrap_seeds(blocks, candidates, frontier.seeds),
        )

        levels: list[tuple[np.ndarray, SplitDecisions]] = []
        while len(frontier.trees):
            sampling_rates = frontier.rates * (frontier.depths < self.max_depth)
            level_broadcast = sc.broadcast((frontier.seeds, sampling_rates, candidates))
            task_args = (level_broadcast, training.class_count, num_partitions)
            results = blocks.by_part(
                forest_levels.count, forest_levels.decide, num_partitions, *task_args
            )
            level_broadcast.destroy()
            decisions = SplitDecisions(*map(np.concatenate, zip(*results)))
            blocks.update(forest_levels.descend, candidates, decisions.splits)
            levels.append((frontier.trees, decisions))
            frontier = frontier.below(decisions.splits)
        return _build_forest_model(levels, candidates, num_trees, training)


def _draw_bootstrap_seeds(
    blocks: CachedTrainingBlocks, candidates: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return a bootstrap seed per tree, rehashing any whose sample is empty (possible on small data)."""
    while not (
        sample_sizes := blocks.total(forest_levels.bootstrap_sizes, candidates, seeds)
    ).all():
        seeds = np.where(sample_sizes > 0, seeds, splitmix64_hash(seeds))
    return seeds


class _Frontier(NamedTuple):
    """Nodes awaiting a split. Each uses its seed to sample the fraction ``rates`` of the features."""

    trees: np.ndarray
    depths: np.ndarray
    seeds: np.ndarray
    rates: np.ndarray

    def below(self, splits: np.ndarray) -> _Frontier:
        child_counts = forest_levels.child_counts(splits)
        trees, depths, seeds, rates = (np.repeat(field, child_counts) for field in self)
        is_retry = np.repeat(splits == RETRY, child_counts)
        sides = concat_ranges(np.ones_like(child_counts), child_counts)
        return _Frontier(
            trees,
            depths + ~is_retry,
            splitmix64_hash(seeds + sides.astype(np.uint64)),
            np.where(is_retry, rates * _RETRY_FACTOR, rates),
        )


def _build_forest_model(
    levels: list[tuple[np.ndarray, SplitDecisions]],
    candidates: np.ndarray,
    num_trees: int,
    training: TrainingSet,
) -> ForestModel:
    tree_indices_by_level, decisions_by_level = zip(*levels)
    decisions = SplitDecisions(*map(np.concatenate, zip(*decisions_by_level)))
    child_counts = forest_levels.child_counts(decisions.splits)
    features, thresholds = decode_run_keys(candidates)
    # A node without a split compares the intercept feature against an unreachable threshold.
    thresholds[features == INTERCEPT_FEATURE] = 2
    split_indices = np.maximum(decisions.splits, 0)
    children = np.where(
        child_counts > 0,
        num_trees + lengths_to_offsets(child_counts)[:-1],
        np.arange(len(child_counts)),
    )
    nodes = ForestNodes(
        features.astype(np.int32)[split_indices],
        thresholds.astype(np.min_scalar_type(int(thresholds.max())))[split_indices],
        children.astype(np.int32),
        lengths_to_offsets(decisions.leaf_sizes).astype(np.int32),
        decisions.labels,
        decisions.shares,
    )
    gains = np.zeros((num_trees, training.feature_count))
    np.add.at(
        gains, (np.concatenate(tree_indices_by_level), nodes.features), decisions.gains
    )
    return ForestModel(nodes, gains, training.class_count)
