"""Principal component analysis (PCA) of the sparse visit features.

With many categories the covariance matrix does not fit in memory, and centring would make the rows
dense. Instead, each pass multiplies the covariance by a small block of vectors, working directly on
the sparse rows. The blocks come from a block Lanczos iteration restarted from its top Ritz vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.models.blocks import INTERCEPT_FEATURE, SparseBlock
from tilltrip.models.scoring import with_scores
from tilltrip.models.training import ExampleBlock, CachedTrainingBlocks, TrainingSet
from tilltrip.operators.features import VisitFeatures
from tilltrip.operators.vocabulary import FeatureSet, FeatureSpace
from tilltrip.sources.tables import write_table
from tilltrip.tasks import matrix_to_list_array

log = logging.getLogger(__name__)

# Extra vectors per block, which speed up convergence of the last requested components.
_OVERSAMPLING_DIRECTIONS = 14
_MAX_BASIS_BLOCKS = 3
_MAX_PASSES = 200
# The fit converges when no component's variance increases by more than this fraction in a pass.
_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model over ``space``. ``directions`` has orthonormal rows, by descending variance.

    A visit's feature vector is ln(1 + units) for each category, centred on the training mean.
    Labels and weekdays are ignored.
    """

    space: FeatureSpace
    means: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, features: VisitFeatures, num_components: int) -> PrincipalComponents:
        """Fit ``num_components`` components, at most one per category, on materialized features."""
        if num_components < 1:
            raise ValueError("There must be at least one component")
        width = len(features.space.categories)
        num_visits = features.rows.count()
        if not width or not num_visits:
            return cls(
                features.space,
                np.zeros(width),
                np.eye(min(num_components, width), width),
            )
        training_df = features.without_weekdays().withColumn("label", F.lit(0))
        with CachedTrainingBlocks(
            TrainingSet(training_df, num_visits, width, 1),
            effort=num_components // 16 + 1,
        ) as blocks:
            means = blocks.total(_sum_log_features, width) / num_visits

            def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
                return (
                    blocks.total(
                        _scatter_matrix_product,
                        _with_centring_intercepts(vectors, means),
                    )
                    / num_visits
                )

            return cls(
                features.space,
                means,
                _compute_top_eigenvectors(
                    multiply_by_covariance, width, num_components
                ),
            )

    def project(self, features: VisitFeatures) -> DataFrame:
        """Return each visit's component ``scores`` and the ``squared_length`` of its centred vector."""
        if features.space != self.space:
            raise ValueError(
                "The features have other columns than the components were fitted on"
            )
        weights = _with_centring_intercepts(self.directions, self.means)
        means = np.append(self.means, 0)

        def compute_norms_and_scores(block: SparseBlock) -> np.ndarray:
            block = _log_transform(block)
            # Start from an empty basket, whose centred vector is -means, and correct non-zero entries.
            corrections = block.values * (block.values - 2 * means[block.features])
            terms = np.where(
                block.features == INTERCEPT_FEATURE, means @ means, corrections
            )
            squared_norms = np.bincount(block.rows, block.per_entry(terms)).clip(0)
            return np.vstack(
                [squared_norms, *(block.times(weights) if len(weights) else ())]
            )

        return with_scores(
            features.without_weekdays(), compute_norms_and_scores
        ).select(
            "visit_id",
            "trip_type",
            F.col("scores")[0].alias("squared_length"),
            F.slice("scores", 2, len(weights)).alias("scores"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per category with its ``mean`` and its loadings in ``directions``."""
        has_string_categories = self.space.feature_set is FeatureSet.DEPARTMENT
        categories = pa.array(
            self.space.categories, pa.string() if has_string_categories else pa.int32()
        )
        columns = {
            "mean": self.means,
            "directions": matrix_to_list_array(self.directions.T),
        }
        table = pa.table({self.space.feature_set.value: categories} | columns)
        write_table(spark.createDataFrame(table), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        """Load a model written by :meth:`save`, to project new visits onto the same components."""
        table = spark.read.parquet(path).toArrow()
        table = table.sort_by(category_col := table.column_names[0])
        num_components = pc.max(pc.list_value_length(table["directions"])).as_py() or 0
        directions = (
            pc.list_flatten(table["directions"])
            .to_numpy()
            .reshape(len(table), num_components)
        )
        space = FeatureSpace(
            FeatureSet(category_col), tuple(table[category_col].to_pylist())
        )
        return cls(space, table["mean"].to_numpy(), directions.T)


def _compute_top_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], width: int, k: int
) -> np.ndarray:
    """Return the top ``k`` eigenvectors, as rows, of the symmetric matrix that ``matmul`` applies."""
    block_size = min(k + _OVERSAMPLING_DIRECTIONS, width)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(width, block_size)))[0].T
    basis = np.zeros((0, width))
    products = np.zeros((0, width))
    prev_eigenvalues = -np.inf
    for _ in range(_MAX_PASSES):
        basis = np.vstack([basis, block])
        products = np.vstack([products, matmul(block)])
        eigenvalues, rotation = np.linalg.eigh(basis @ products.T)
        top = np.argsort(-eigenvalues)[: _MAX_BASIS_BLOCKS * block_size]
        eigenvalues = eigenvalues[top]
        basis = rotation.T[top] @ basis
        products = rotation.T[top] @ products

        residuals = (
            products[:block_size] - eigenvalues[:block_size, None] * basis[:block_size]
        )
        _, singular_values, block = np.linalg.svd(
            residuals - residuals @ basis.T @ basis, False
        )
        block = block[singular_values > _ROUNDING_TOLERANCE * max(eigenvalues[0], 1)]
        block = np.linalg.qr((block - block @ basis.T @ basis).T)[0].T
        if (
            not len(block)
            or (
                eigenvalues[:k] - prev_eigenvalues <= _TOLERANCE * eigenvalues[:k]
            ).all()
        ):
            break
        prev_eigenvalues = eigenvalues[:k]
    else:
        log.warning(
            "The components used all %d passes and may be short of the best",
            _MAX_PASSES,
        )
    directions = basis[:k]
    dominant_loadings = np.take_along_axis(
        directions, np.abs(directions).argmax(1, keepdims=True), 1
    )
    return directions * np.sign(dominant_loadings)


def _with_centring_intercepts(directions: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Append an intercept to each direction that implicitly subtracts the means from every row."""
    return np.column_stack([directions, -directions @ means])


def _log_transform(block: SparseBlock) -> SparseBlock:
    return block._replace(
        values=np.where(block.features == INTERCEPT_FEATURE, 1, np.log1p(block.values))
    )


def _sum_log_features(examples: ExampleBlock, width: int) -> np.ndarray:
    return _log_transform(examples.block).transposed_times(
        examples.weights[None], width + 1
    )[0, :-1]


def _scatter_matrix_product(examples: ExampleBlock, weights: np.ndarray) -> np.ndarray:
    """Sum a block's rows weighted by their scores. Scores sum to 0 overall, so rows need no centring."""
    block = _log_transform(examples.block)
    return block.transposed_times(
        block.times(weights) * examples.weights, weights.shape[1]
    )[:, :-1]
