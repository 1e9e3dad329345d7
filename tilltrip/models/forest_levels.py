"""Executor-side functions for training one level of a random forest.

The frontier nodes of a level are indexed from 0. A block's state is an array with three rows: node,
row index and weight. It has one column per (tree, bootstrap row) pair that is not yet in a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from tilltrip.models.blocks import (
    INTERCEPT_FEATURE,
    SparseBlock,
    decode_run_keys,
    encode_run_keys,
)
from tilltrip.models.training import ExampleBlock
from tilltrip.tasks import lengths_to_offsets, concat_ranges, splitmix64_hash

# A node's split is a candidate index or one of these sentinels. Index 0 is the intercept feature.
LEAF = -1
RETRY = 0
# Sized so that a chunk's working arrays fit in one core's CPU cache.
_ENTRIES_PER_CHUNK = 1 << 15


class SplitDecisions(NamedTuple):
    """The split and gain of each node. A leaf has ``leaf_sizes`` labels and class proportions."""

    splits: np.ndarray
    gains: np.ndarray
    leaf_sizes: np.ndarray
    labels: np.ndarray
    shares: np.ndarray


def child_counts(splits: np.ndarray) -> np.ndarray:
    """Return the number of children per node: 0 for a leaf, 1 for a retry and 2 for a split."""
    return np.sign(splits) + 1


def plant(
    examples: ExampleBlock, candidates: np.ndarray, tree_seeds: np.ndarray
) -> np.ndarray:
    """Assign each tree's bootstrap sample to its root, longest rows first to speed up counting."""
    sorted_rows = np.argsort(-np.bincount(examples.block.rows), kind="stable")
    sample_counts = _compute_bootstrap_counts(examples, candidates, tree_seeds).T[
        sorted_rows
    ]
    positions, trees = sample_counts.nonzero()
    return np.array(
        [trees, sorted_rows[positions], sample_counts[positions, trees]], np.int32
    )


def bootstrap_sizes(
    examples: ExampleBlock, candidates: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the number of visits each tree samples from a block."""
    return _compute_bootstrap_counts(examples, candidates, seeds).sum(axis=1)


def _compute_bootstrap_counts(
    examples: ExampleBlock, candidates: np.ndarray, tree_seeds: np.ndarray
) -> np.ndarray:
    """Return sample counts by tree and row, determined only by the tree seed and row content."""
    block = examples.block
    visit_counts = examples.weights
    row_hashes = splitmix64_hash(examples.labels.astype(np.uint64))
    np.add.at(
        row_hashes,
        block.rows,
        splitmix64_hash(~_places(block, candidates).astype(np.uint64)),
    )
    sample_counts = np.empty((len(tree_seeds), block.size), np.int32)
    for mean in np.unique(visit_counts).tolist():
        mask = visit_counts == mean
        uniform_draws = _hash_to_uniform(
            splitmix64_hash(tree_seeds[:, None] + row_hashes[mask])
        )
        sample_counts[:, mask] = np.searchsorted(_poisson_cdf(mean), uniform_draws)
    return sample_counts


def count(
    examples: ExampleBlock, level: Broadcast, classes: int, parts: int
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Sum a block's weights by node, sampled candidate and class, partitioned by node range."""
    seeds, sampling_rates, candidates = level.value
    entry_rows, candidate_indices = _fast_divmod(
        _entries(examples.block, candidates), len(candidates)
    )
    feature_hashes = splitmix64_hash(
        decode_run_keys(candidates)[0].astype(np.uint64)
    ).take(candidate_indices)
    bin_offsets = candidate_indices * classes + examples.labels.take(entry_rows)
    row_lengths = np.bincount(entry_rows, minlength=examples.block.size)
    row_offsets = lengths_to_offsets(row_lengths)

    keys = [np.zeros(0, int)]
    weights = [np.zeros(0, np.int32)]
    for chunk, width in _iter_padded_chunks(row_lengths.take(examples.state[1])):
        (nodes, rows), pair_weights = (
            examples.state[:2, chunk].astype(int),
            examples.state[2, chunk],
        )
        # One column of entry indices per pair. Padding past the end of a row is masked out below.
        entries = row_offsets.take(rows) + np.arange(width)[:, None]
        hashes = splitmix64_hash(
            feature_hashes.take(entries, mode="clip") ^ seeds.take(nodes)
        )
        is_sampled = (_hash_to_uniform(hashes) < sampling_rates.take(nodes)) & (
            entries < row_offsets.take(rows + 1)
        )
        sampled = np.flatnonzero(is_sampled)
        node_offsets = nodes * (len(candidates) * classes)
        _, pair_indices = _fast_divmod(sampled, len(rows))
        # Every node counts the intercept feature, which occupies its first histogram bins.
        keys.append(node_offsets + examples.labels.take(rows))
        keys.append(
            node_offsets.take(pair_indices) + bin_offsets.take(entries.take(sampled))
        )
        weights += [pair_weights, pair_weights.take(pair_indices)]
    keys, weights = _sum_by_key(np.concatenate(keys), np.concatenate(weights))

    node_bounds = np.arange(parts + 1) * len(seeds) // parts
    key_bounds = np.searchsorted(keys, node_bounds * len(candidates) * classes)
    for partition_id in np.flatnonzero(np.diff(key_bounds)).tolist():
        partition_slice = slice(key_bounds[partition_id], key_bounds[partition_id + 1])
        yield partition_id, (keys[partition_slice], weights[partition_slice])


def decide(
    pieces: list[tuple[np.ndarray, np.ndarray]],
    level: Broadcast,
    classes: int,
    _parts: int,
) -> tuple[np.ndarray, ...]:
    """Merge all blocks' counts for a node range and return its :class:`SplitDecisions` fields."""
    _, sampling_rates, candidates = level.value
    keys, weights = _sum_by_key(*map(np.concatenate, zip(*pieces)))
    bins, labels = _fast_divmod(keys, classes)
    bin_starts, bin_ids = _find_runs(bins)
    counts = np.zeros((len(bin_starts), classes))
    counts[bin_ids, labels] = weights

    # A node's bins start with the intercept, and each feature's values are in descending order.
    nodes, candidate_indices = _fast_divmod(bins[bin_starts], len(candidates))
    node_starts, node_ids = _find_runs(nodes)
    feature_starts, feature_ids = _find_runs(
        nodes * len(candidates) + _max_value_indices(candidates)[candidate_indices]
    )
    totals = counts[node_starts]
    right = counts.cumsum(axis=0)
    right -= (right[feature_starts] - counts[feature_starts])[feature_ids]
    left = totals[node_ids] - right
    split_scores = np.where(
        left.any(axis=1), _weighted_gini_purity(left) + _weighted_gini_purity(right), -1
    )
    best_scores = np.maximum.reduceat(split_scores, node_starts)
    tied_candidates = np.where(
        split_scores == best_scores[node_ids], candidate_indices, len(candidates)
    )
    best_candidates = np.minimum.reduceat(tied_candidates, node_starts)

    sampling_rates = sampling_rates[nodes[node_starts]]
    has_split = best_scores > 0
    is_leaf = (np.count_nonzero(totals, axis=1) == 1) | (
        ~has_split & ((sampling_rates == 0) | (sampling_rates >= 1))
    )
    splits = np.where(
        is_leaf, LEAF, np.where(has_split, best_candidates, RETRY)
    ).astype(np.int32)
    gains = np.maximum(best_scores - _weighted_gini_purity(totals), 0) * (splits > 0)
    proportions = totals / totals.sum(axis=1, keepdims=True) * is_leaf[:, None]
    leaf_labels = proportions.nonzero()[1].astype(np.int16)
    leaf_sizes = np.count_nonzero(proportions, axis=1).astype(np.int16)
    return (
        splits,
        gains,
        leaf_sizes,
        leaf_labels,
        proportions[proportions > 0].astype(np.float32),
    )


def descend(
    examples: ExampleBlock, candidates: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Route each (tree, row) pair to its child node, dropping pairs that have reached a leaf.

    Most rows do not contain the split feature. A 64-bit bitmask of each row's features filters
    these out cheaply, so only the possible matches need a value lookup.
    """
    next_state = examples.state.compress(splits.take(examples.state[0]) != LEAF, axis=1)
    split_indices = splits.take(next_state[0])
    rows = next_state[1].astype(np.intp)
    next_state[0] = lengths_to_offsets(child_counts(splits)).take(next_state[0])

    entries = _entries(examples.block, candidates)
    entry_rows, candidate_indices = _fast_divmod(entries, len(candidates))
    feature_bits = 1 << decode_run_keys(candidates)[0] % 64
    row_bitmasks = np.zeros(examples.block.size, int)
    feature_bits[RETRY] = 0
    row_starts = np.flatnonzero(np.diff(entry_rows, prepend=-1) != 0)
    row_bitmasks[entry_rows.take(row_starts)] = np.bitwise_or.reduceat(
        feature_bits.take(candidate_indices), row_starts
    )
    possible_matches = np.flatnonzero(
        row_bitmasks[rows] & feature_bits.take(split_indices) != 0
    )
    split_indices = split_indices[possible_matches]
    row_keys = rows[possible_matches] * len(candidates)
    # Seek to the feature's highest value. The row goes right if that entry's key <= the split's key.
    positions = entries.searchsorted(
        row_keys + _max_value_indices(candidates)[split_indices]
    )
    next_state[0, possible_matches] += (
        np.append(entries, np.iinfo(int).max)[positions] <= row_keys + split_indices
    )
    return next_state


def _iter_padded_chunks(row_lengths: np.ndarray) -> Iterator[tuple[slice, int]]:
    """Yield (slice of pairs, padded row width), sizing each chunk by ``_ENTRIES_PER_CHUNK``."""
    widths = np.maximum.accumulate(row_lengths[::-1])[::-1]
    start = 0
    while start < len(row_lengths):
        width = int(widths[start])
        stop = start + _ENTRIES_PER_CHUNK // (width + 1) + 1
        yield slice(start, stop), width
        start = stop


def _fast_divmod(keys: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. NumPy's division by a scalar is much faster than its modulo."""
    quotients = keys // divisor
    return quotients, keys - quotients * divisor


def _max_value_indices(candidates: np.ndarray) -> np.ndarray:
    """Return, for each candidate, the candidate index of its feature's highest value."""
    features, _ = decode_run_keys(candidates)
    return features.searchsorted(features)


def _places(block: SparseBlock, candidates: np.ndarray) -> np.ndarray:
    """Return the candidate index of each entry."""
    return block.per_entry(
        candidates.searchsorted(encode_run_keys(block.features, block.values))
    )


def _entries(block: SparseBlock, candidates: np.ndarray) -> np.ndarray:
    """Return sorted non-intercept entries, encoded as ``row * len(candidates) + candidate_index``."""
    key_dtype = np.min_scalar_type(block.size * len(candidates))
    keys = block.rows.astype(key_dtype) * len(candidates) + _places(
        block, candidates
    ).astype(key_dtype)
    return np.sort(keys[block.size :]).astype(int)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each run of equal, non-negative values, and each value's run index."""
    is_start = np.diff(values, prepend=-1) != 0
    return np.flatnonzero(is_start), is_start.cumsum() - 1


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights by key, bit-packing them into the keys if they fit, as sort is much faster than argsort."""
    shift = int(weights.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift < 64:
        keys = keys << shift
        keys |= weights
        keys.sort()
        weights = keys.astype(weights.dtype) & (1 << shift) - 1
        keys >>= shift
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_start)
    return keys[starts], np.add.reduceat(weights, starts, dtype=weights.dtype)


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return each node's total weight minus its weighted Gini impurity."""
    return np.einsum("ij,ij->i", counts, counts) / np.maximum(
        np.einsum("ij->i", counts), 1
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _poisson_cdf(mean: int) -> np.ndarray:
    """Return the Poisson CDF at 0, 1, 2, ... for bootstrapping ``mean`` identical visits."""
    pmf_ratios = mean / np.arange(1, mean + 10 * math.isqrt(mean) + 20)
    return np.exp(np.append(0, np.log(pmf_ratios).cumsum()) - mean).cumsum()
