"""Column-major NumPy representation of a batch of sparse feature rows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tilltrip.tasks import explode_lists

# Constant feature with value 1 in every row, used for intercepts and totals.
INTERCEPT_FEATURE = -1


def encode_run_keys(features: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    """Encode complex keys that sort lexicographically by feature, then by descending value."""
    return features - 1j * values


def decode_run_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode keys from :func:`encode_run_keys` into features and values."""
    return keys.real.astype(int), -keys.imag


class SparseBlock(NamedTuple):
    """A sparse matrix of ``size`` rows, run-length encoded by feature and value.

    Runs are sorted by feature, then by descending value. Run ``n`` covers the row indices
    ``rows[starts[n]:starts[n + 1]]``, so the rows at or above any threshold form a single slice.
    """

    size: int
    rows: np.ndarray
    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.Array | pa.ChunkedArray, units: pa.Array | pa.ChunkedArray
    ) -> SparseBlock:
        """Build a block from the ``indices`` and ``units`` columns of an Arrow batch."""
        num_rows = len(indices)
        rows, features = explode_lists(indices)
        rows = np.concatenate([np.arange(num_rows), rows])
        features = np.concatenate(
            [np.full(num_rows, INTERCEPT_FEATURE), features.to_numpy()]
        )
        values = np.concatenate([np.ones(num_rows), explode_lists(units)[1].to_numpy()])
        order = np.lexsort((-values, features))
        features, values = features[order], values[order]
        starts = np.flatnonzero(
            np.diff(encode_run_keys(features, values), prepend=np.nan)
        )
        return cls(
            num_rows,
            rows[order].astype(np.min_scalar_type(num_rows)),
            np.append(starts, len(order)),
            features[starts],
            values[starts],
        )

    def per_entry(self, run_values: np.ndarray) -> np.ndarray:
        """Expand one value per run to one value per entry."""
        return np.repeat(run_values, np.diff(self.starts))

    def dense(self, width: int, max_rows: int) -> Iterator[np.ndarray]:
        """Yield the rows as dense matrices of ``width`` features plus a final intercept column."""
        features = self.per_entry(self.features)
        values = self.per_entry(self.values)
        dtype = np.min_scalar_type(int(self.values.max()))
        for start in range(0, self.size, max_rows):
            matrix = np.zeros((min(max_rows, self.size - start), width + 1), dtype)
            in_chunk = (self.rows >= start) & (self.rows < start + len(matrix))
            matrix[self.rows[in_chunk] - start, features[in_chunk]] = values[in_chunk]
            yield matrix

    def at_least(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a row mask per ``feature >= threshold`` test. Thresholds must be positive."""
        slice_starts = self.starts[np.searchsorted(self.features, features)]
        keys = encode_run_keys(self.features, self.values)
        slice_stops = self.starts[
            np.searchsorted(keys, encode_run_keys(features, thresholds), side="right")
        ]
        masks = np.zeros((len(features), self.size), bool)
        for mask, start, stop in zip(masks, slice_starts, slice_stops):
            mask[self.rows[start:stop]] = True
        return masks

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ w`` for each weight vector ``w``. The last weight is the intercept."""
        rows = self.rows.astype(np.intp)
        terms = weights[:, self.features] * self.values
        return np.stack(
            [np.bincount(rows, self.per_entry(term), self.size) for term in terms]
        )

    def transposed_times(self, factors: np.ndarray, width: int) -> np.ndarray:
        """Compute ``X.T @ f`` for each vector ``f`` of per-row factors, with the intercept last."""
        rows = self.rows.astype(np.intp)
        columns = self.features % width
        run_sums = (
            np.add.reduceat(factor.take(rows), self.starts[:-1]) for factor in factors
        )
        return np.stack(
            [np.bincount(columns, sums * self.values, width) for sums in run_sums]
        )
