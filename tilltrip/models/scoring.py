"""Shuffle-free scoring for models whose size is bounded by their hyperparameters."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.models.blocks import SparseBlock
from tilltrip.tasks import matrix_to_list_array


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins, one row per class, to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / sum(exp_margins)


def with_scores(
    df: DataFrame, score_fn: Callable[[SparseBlock], np.ndarray]
) -> DataFrame:
    """Add a ``scores`` array column, one value per class, to a batch or streaming DataFrame."""

    @F.arrow_udf("array<double>")
    def class_scores(indices: pa.Array, units: pa.Array) -> pa.Array:
        return matrix_to_list_array(score_fn(SparseBlock.of(indices, units)).T)

    return df.withColumn("scores", class_scores("indices", "units"))
