"""Compute the leading eigenvalues and eigenvectors of a symmetric matrix.

Follows Golub and Van Loan, "Matrix Computations", chapter 8. Householder reflections reduce the
matrix to tridiagonal form, bisection on Sturm counts isolates each eigenvalue, and inverse
iteration finds its eigenvector. Only the first step takes more than quadratic time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_BISECTION_ITERATIONS = 100
_INVERSE_ITERATIONS = 5
# Eigenvalues within this gap, relative to the matrix norm, are treated as a cluster.
_CLUSTER_GAP = 1e-3


class TridiagonalMatrix(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, using the negative terms of its Sturm sequence."""
        min_pivot = (_EPSILON * self.norm) ** 2
        counts = np.zeros(len(shifts), int)
        terms = np.ones(len(shifts))
        for diag, off_diag_squared in zip(self.diagonal, np.append(0, self.beside**2)):
            terms = diag - shifts - off_diag_squared / terms
            terms = np.where(np.abs(terms) < min_pivot, -min_pivot, terms)
            counts += terms < 0
        return counts

    def leading_values(self, k: int) -> np.ndarray:
        """Return the ``k`` largest eigenvalues in descending order, using vectorized bisection."""
        target_indices = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -2 * self.norm)
        high = np.full(k, 2 * self.norm)
        for _ in range(_BISECTION_ITERATIONS):
            mid = (low + high) / 2
            is_above = self.count_below(mid) > target_indices
            low = np.where(is_above, low, mid)
            high = np.where(is_above, mid, high)
        return (low + high) / 2

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows, for ``eigenvalues`` given in descending order.

        Inverse iteration cannot separate close eigenvalues, so each iteration reorthogonalizes the
        vector against the previous vectors in its cluster.
        """
        eigenvectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * self.norm:
                cluster_start = i
            # Keep shifts distinct, or rounding would favor the same vector in a cluster every time.
            shift = min(eigenvalue, shift - 10 * _EPSILON * self.norm)
            cluster = eigenvectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self._solve(shift, eigenvectors[i])
                for _ in range(2):
                    vector -= cluster @ vector @ cluster
                eigenvectors[i] = vector / np.linalg.norm(vector)
        return eigenvectors

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift * I) x = rhs`` by Gaussian elimination with partial pivoting.

        Near-zero pivots are replaced with a small positive value.
        """
        min_pivot = _EPSILON * self.norm
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each row holds three entries starting at the pivot column, then its right-hand side.
        rows = [
            *zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:].tolist()),
            (0.0,) * 4,
        ]
        upper_rows = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in rows:
            (pivot, *rest), other_row = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            pivot = pivot if abs(pivot) > min_pivot else min_pivot
            upper_rows.append((pivot, *rest))
            first, second, row_rhs = (
                a - b * other_row[0] / pivot for a, b in zip(other_row[1:], rest)
            )
            row = (first, second, 0.0, row_rhs)

        x_reversed = [0.0, 0.0]
        for pivot, first, second, row_rhs in reversed(upper_rows):
            x_reversed.append(
                (row_rhs - first * x_reversed[-1] - second * x_reversed[-2]) / pivot
            )
        return np.array(x_reversed[:1:-1])


def tridiagonalize(matrix: np.ndarray) -> tuple[TridiagonalMatrix, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors.

    Reflection ``n`` acts on the coordinates after ``n``. A zero vector represents the identity.
    """
    submatrix = np.array(matrix, float)
    diagonal = []
    off_diagonal = []
    reflectors = []
    while len(submatrix) > 1:
        diagonal.append(submatrix[0, 0])
        reflector = submatrix[0, 1:].copy()
        submatrix = submatrix[1:, 1:]
        off_diagonal.append(-np.copysign(np.linalg.norm(reflector), reflector[0]))
        reflector[0] -= off_diagonal[-1]
        reflector /= np.linalg.norm(reflector) or 1
        reflectors.append(reflector)
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= (
            2 * np.column_stack([reflector, update]) @ np.vstack([update, reflector])
        )
    return (
        TridiagonalMatrix(np.append(diagonal, submatrix), np.array(off_diagonal)),
        reflectors,
    )


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` largest eigenvalues, descending, and orthonormal eigenvectors as rows.

    Signs are normalized so that the largest-magnitude entry of each eigenvector is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = tridiagonal.leading_values(k)
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for reflector in reversed(reflectors):
        trailing_cols = eigenvectors[:, -len(reflector) :]
        trailing_cols -= 2 * np.outer(trailing_cols @ reflector, reflector)
    dominant_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenvalues * scale, eigenvectors * np.sign(dominant_entries)
