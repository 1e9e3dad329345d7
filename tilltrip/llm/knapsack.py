"""Bounded subset-sum solver that picks a document count per length to best match a budget.

An initial proportional allocation takes the same fraction of documents from each length, which
approximates the budget and preserves the length distribution. A knapsack pass then adds and removes
documents. Its DP table is a bitset of the totals in a window around the initial total, so its size
is independent of the budget. The window doubles until the result is provably optimal; the first
window is almost always enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the per-size document quotas, at most ``counts``, whose total is closest to ``budget``.

    Ties go to the lower total. Documents of size 0 are never selected.
    """
    quotas = np.zeros(len(sizes), np.int64)
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes * counts))
    if len(order):
        quotas[order] = _solve_quotas(
            sizes[order].tolist(), counts[order].tolist(), budget
        )
    return quotas


def _solve_quotas(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    subtotals = [size * count for size, count in zip(sizes, counts)]
    total = sum(subtotals)
    max_size = max(sizes)
    size_gcd = math.gcd(*sizes)
    budget = min(budget, total)

    quotas, running_total, allocated = [], 0, 0
    for size, count, subtotal in zip(sizes, counts, subtotals):
        running_total += subtotal
        quotas.append(min((running_total * budget // total - allocated) // size, count))
        allocated += size * quotas[-1]
    shortfall = budget - allocated
    adjustments = [
        _QuotaAdjustment(index, sign * num_docs, sign * num_docs * size)
        for index, (size, count, quota) in enumerate(zip(sizes, counts, quotas))
        for sign, available in ((1, count - quota), (-1, quota))
        for num_docs in _binary_split(available)
    ]

    # Every total is a multiple of the GCD, so none can be closer to the shortfall than this.
    ideal = (2 * shortfall + size_gcd - 1) // (2 * size_gcd) * size_gcd
    # The optimum nearest the initial allocation never swaps two subsets with equal totals. It thus
    # changes at most 2 * max_size documents, and never both adds and removes the same length.
    max_radius = min(2 * max_size**2, total - max(subtotals)) + 2 * max_size
    window = _BitsetWindow(2 * max_size)
    while (
        best := window.closest(adjustments, shortfall, ideal)
    ) != ideal and window.radius < max_radius:
        window = _BitsetWindow(2 * window.radius)
    for adjustment in window.moves_to(best, adjustments):
        quotas[adjustment.number] += adjustment.documents
    return quotas


class _QuotaAdjustment(NamedTuple):
    """A change to the quota at index ``number``: add ``documents``, or remove them if negative."""

    number: int
    documents: int
    tokens: int


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to ``count``."""
    return [min(1 << bit, count - (1 << bit) + 1) for bit in range(count.bit_length())]


@dataclass(frozen=True)
class _BitsetWindow:
    """Subset-sum DP over totals within ``radius`` of the initial total, with one bit per total."""

    radius: int

    def closest(
        self, adjustments: Sequence[_QuotaAdjustment], target: int, ideal: int
    ) -> int:
        """Return the reachable total closest to ``target``, stopping early at ``ideal``."""
        reachable = self._reach(1 << self.radius, adjustments, ideal)
        target_bit = self.radius + target
        gap_below = target_bit + 1 - (reachable & ((2 << target_bit) - 1)).bit_length()
        upper_bits = reachable >> target_bit
        gap_above = (upper_bits & -upper_bits).bit_length() - 1
        return target + gap_above if 0 <= gap_above < gap_below else target - gap_below

    def moves_to(
        self, total: int, adjustments: Sequence[_QuotaAdjustment]
    ) -> list[_QuotaAdjustment]:
        """Return a subset of ``adjustments`` that sums to ``total``, which must be reachable."""
        return self._trace(1 << self.radius, adjustments, total)

    def _trace(
        self, reachable: int, adjustments: Sequence[_QuotaAdjustment], total: int
    ) -> list[_QuotaAdjustment]:
        """Backtrack by divide and conquer, to avoid storing one bitset per adjustment."""
        if self._holds(reachable, total):
            return []
        if len(adjustments) == 1:
            return [*adjustments]
        left = adjustments[: len(adjustments) // 2]
        right = adjustments[len(adjustments) // 2 :]
        right_subset = self._trace(self._reach(reachable, left, total), right, total)
        return (
            self._trace(
                reachable, left, total - sum(adj.tokens for adj in right_subset)
            )
            + right_subset
        )

    def _reach(
        self, reachable: int, adjustments: Sequence[_QuotaAdjustment], stop_total: int
    ) -> int:
        window_mask = (2 << 2 * self.radius) - 1
        for *_, tokens in adjustments:
            if abs(tokens) <= 2 * self.radius:
                reachable |= (
                    (reachable << tokens) & window_mask
                    if tokens > 0
                    else reachable >> -tokens
                )
                if self._holds(reachable, stop_total):
                    break
        return reachable

    def _holds(self, reachable: int, total: int) -> bool:
        return bool(reachable >> (self.radius + total) & 1)
