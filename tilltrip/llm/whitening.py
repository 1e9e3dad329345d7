"""PCA whitening: project embeddings onto their top principal components with unit variance.

The covariance takes two passes, one for the mean and one for the centred products, which is
numerically stable even for a large mean. Only these statistics are collected to the driver; their
size depends on the dimension alone. The projection is broadcast, so whitening needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.llm.columns import is_finite_vector
from tilltrip.llm.eigenpairs import leading_eigenpairs
from tilltrip.operators.sums import sum_over_batches
from tilltrip.session import materialize
from tilltrip.sources.folders import read_json, write_json
from tilltrip.tasks import matrix_to_list_array

# At this limit the covariance matrix takes 134 MB.
MAX_DIMENSIONS = 4_096
# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-10
_METADATA_FILE = "whitening.json"


class Moments(NamedTuple):
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Moments:
        """Compute moments of valid ``vector`` values. Materialize ``rows``: it is read 3 times."""
        vectors_df = rows.select("vector").filter(is_finite_vector(F.col("vector")))
        count, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not width:
            return cls(count, np.zeros(0), np.zeros((0, 0)))
        if width > MAX_DIMENSIONS:
            raise ValueError(f"A vector may have at most {MAX_DIMENSIONS:,} dimensions")

        def sum_vectors(batch: pa.Table) -> np.ndarray:
            return _to_matrix(batch["vector"], width).sum(axis=0)

        def sum_outer_products(batch: pa.Table) -> np.ndarray:
            centred = _to_matrix(batch["vector"], width) - mean
            return np.triu(centred.T @ centred)

        mean = sum_over_batches(vectors_df, sum_vectors, (width,)) / count
        upper_triangle = (
            sum_over_batches(vectors_df, sum_outer_products, (width, width)) / count
        )
        return cls(count, mean, upper_triangle + np.triu(upper_triangle, 1).T)


@dataclass(frozen=True)
class Whitening:
    """A fitted projection. Rows of ``directions`` are unit vectors, by descending ``variances``.

    Vectors that are null or contain a null or non-finite entry are excluded from fitting and
    project to null. Vectors are zero-padded or truncated to the longest length seen during
    fitting. Duplicates count once per occurrence. Zero-variance directions cannot be scaled and
    are dropped, so an empty table yields no components.
    """

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, rows: DataFrame, components: int) -> Whitening:
        """Fit up to ``components`` components on the ``vector`` column of materialized rows."""
        if components < 1:
            raise ValueError("Whitening needs at least one component")
        _, mean, covariance = Moments.of(rows)
        variances, directions = leading_eigenpairs(covariance, components)
        # Even identical vectors can differ from their floating-point mean by a few ULPs.
        noise_floor = ((8 * np.spacing(mean)) ** 2).sum()
        has_variance = variances > max(
            _MIN_VARIANCE_RATIO * variances.max(initial=0), noise_floor
        )
        return cls(
            mean,
            directions[has_variance],
            variances[has_variance],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vector: Column) -> Column:
        """Return the whitened vector, with one coordinate per component."""
        projection = self.directions / np.sqrt(self.variances)[:, None]
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            (self.mean, projection)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
            return matrix_to_list_array(
                np.einsum(
                    "ij,kj->ik", _to_matrix(vectors, len(mean)) - mean, projection
                )
            )

        is_valid = is_finite_vector(vector)
        return F.when(
            is_valid, whiten(F.when(is_valid, F.slice(vector, 1, len(self.mean))))
        )

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity.

        This measures numerical error on the training vectors, and drift on new data.
        """
        whitened_df = materialize(
            rows.select(self.project(F.col("vector")).alias("vector"))
        )
        covariance = Moments.of(whitened_df).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection to the directory ``path``, overwriting any existing one."""
        metadata = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        write_json(spark, f"{path}/{_METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a saved projection to apply the same transform to new vectors."""
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no completely saved whitening")
        mean = np.array(metadata["mean"])
        variances = np.array(metadata["variances"])
        directions = np.reshape(metadata["directions"], (len(variances), len(mean)))
        return cls(mean, directions, variances, metadata["total_variance"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
