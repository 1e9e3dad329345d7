"""Links between documents, represented as edges from a ``node`` to a smaller ``parent``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_SCHEMA = "node long, parent long"


def reduce_to_star_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce a task's edges, given as indices into ``ids``, to one edge per non-root id.

    Each id points to the smallest id in its connected component, which preserves connectivity.
    """
    ids, inverse = np.unique(ids, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    parents = np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    has_parent = parents != np.arange(len(ids))
    return pa.record_batch(
        {"node": ids[has_parent], "parent": ids[parents[has_parent]]}
    )


def with_component(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add ``component``: the parent of column ``key`` in ``roots``, defaulting to the key itself."""
    joined = df.join(roots.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component", F.coalesce("parent", key)).drop("parent")
