"""The mergeable Misra-Gries summary of Agarwal et al., "Mergeable Summaries" (2012)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Buffer at least this many counters before merging, since every merge sorts and adds to the error.
_MIN_MERGED_COUNTERS = 1 << 21


class MisraGriesSummary(NamedTuple):
    """Approximate counts of a stream's frequent keys, each underestimated by at most ``error``.

    With a capacity of ``k`` counters, the error is at most ``N / (k + 1)``, where ``N`` is the
    stream's total count. So if ``k > N / threshold``, every key reaching the threshold is retained.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def keys_that_may_reach(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts >= threshold - self.error]


def merge(summaries: Sequence[MisraGriesSummary], capacity: int) -> MisraGriesSummary:
    """Sum the counts by key, keeping at most ``capacity`` counters.

    If there are more, subtract the ``capacity + 1``-th largest count from all of them and drop
    those that are no longer positive.
    """
    keys = np.concatenate([summary.keys for summary in summaries])
    counts = np.concatenate([summary.counts for summary in summaries])
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys = keys[group_starts]
    counts = np.add.reduceat(counts[order], group_starts, dtype=np.int64)

    excess = len(keys) - capacity
    decrement = int(np.partition(counts, excess - 1)[excess - 1]) if excess > 0 else 0
    is_kept = counts > decrement
    return MisraGriesSummary(
        keys[is_kept],
        counts[is_kept] - decrement,
        sum(s.error for s in summaries) + decrement,
    )


def merge_summaries(
    summaries: Iterable[MisraGriesSummary], capacity: int
) -> MisraGriesSummary:
    """Merge one or more summaries in batches, buffering a few times ``capacity`` counters at most."""
    buffer, num_counters = [], 0
    for summary in summaries:
        buffer.append(summary)
        num_counters += len(summary.keys)
        if num_counters >= max(capacity, _MIN_MERGED_COUNTERS):
            buffer = [merge(buffer, capacity)]
            num_counters = 0
    return merge(buffer, capacity)
