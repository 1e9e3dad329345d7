"""Fitted random forests, held in memory if small and persisted as batches of trees if large.

Trees are broadcast, so scoring needs no shuffle. A stored forest makes one pass over the visits per
batch and materializes the accumulated votes in shared storage, so no machine loads the full forest.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.arrays import as_shares
from tilltrip.models.blocks import SparseBlock
from tilltrip.models.scoring import with_scores
from tilltrip.session import materialize
from tilltrip.tasks import concat_ranges

_SCORING_CELLS = 1 << 20
_STORED_CHUNK_BYTES = 1 << 20


class ForestNodes(NamedTuple):
    """The nodes of all trees in level order, so node ``n`` is the root of tree ``n``.

    A row is routed to ``children[node]``, or to ``children[node] + 1`` if its feature value is at
    least the threshold. A leaf is its own child, and its ``labels`` and ``shares`` (class
    proportions) are in the slice ``starts[node]:starts[node + 1]``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    shares: np.ndarray

    def votes(self, matrix: np.ndarray, trees: int, classes: int) -> np.ndarray:
        """Sum the leaf class proportions across trees for each row of a dense matrix."""
        rows = np.tile(np.arange(len(matrix)), trees)
        current_nodes = np.repeat(np.arange(trees), len(matrix))
        active = np.arange(len(rows))
        while len(active):
            nodes = current_nodes[active]
            goes_right = (
                matrix[rows[active], self.features[nodes]] >= self.thresholds[nodes]
            )
            current_nodes[active] = next_nodes = self.children[nodes] + goes_right
            active = active[next_nodes != nodes]
        leaf_sizes = self.starts[current_nodes + 1] - self.starts[current_nodes]
        entries = concat_ranges(self.starts[current_nodes], leaf_sizes)
        flat_indices = np.repeat(rows, leaf_sizes) * classes + self.labels[entries]
        return np.bincount(
            flat_indices, self.shares[entries], len(matrix) * classes
        ).reshape(-1, classes)


@dataclass(frozen=True)
class ForestModel:
    """An in-memory forest. ``gains`` holds the decrease in Gini impurity by tree and feature."""

    nodes: ForestNodes
    gains: np.ndarray
    class_count: int
    gives_probabilities: ClassVar[bool] = True

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self.gains)

    @property
    def gain_shares(self) -> np.ndarray:
        """Each feature's impurity decrease, normalised per tree and summed over trees with any gain."""
        nonzero_gains = self.gains[self.gains.any(axis=1)]
        return (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(axis=0)

    def first(self, trees: int) -> ForestModel:
        """Return the first ``trees`` trees, equivalent to training a forest of that size."""
        return replace(self, gains=self.gains[:trees])

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``scores`` column with the leaf class proportions averaged across trees."""
        return normalize_votes(self._voted(rows, self._broadcast(rows)))

    def add_votes(self, rows: DataFrame) -> DataFrame:
        """Add to ``votes``. Unless streaming, materialize the result and destroy the broadcast."""
        nodes_broadcast = self._broadcast(rows)
        if rows.isStreaming:
            return self._voted(rows, nodes_broadcast)
        votes_df = materialize(self._voted(rows, nodes_broadcast))
        nodes_broadcast.destroy()
        return votes_df

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the mean normalised impurity decrease for each ``feature_index``."""
        return _build_importances_df(spark, self.gain_shares)

    def save(self, path: str) -> dict[str, Any]:
        """Write the arrays under ``path`` and return the model metadata."""
        self.write(f"{path}/arrays")
        return {"class_count": self.class_count}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> ForestModel:
        """Load a model written by :meth:`save`."""
        return cls.read(spark, f"{path}/arrays", document["class_count"])

    def write(self, folder: str) -> None:
        """Write the arrays to Parquet as numbered chunks of an NPZ archive, overwriting ``folder``."""
        archive = io.BytesIO()
        np.savez(archive, gains=self.gains, **self.nodes._asdict())
        archive.seek(0)
        chunks = list(iter(lambda: archive.read(_STORED_CHUNK_BYTES), b""))
        table = pa.table({"number": np.arange(len(chunks)), "content": chunks})
        batched_table = pa.Table.from_batches(table.to_batches(max_chunksize=16))
        SparkSession.active().createDataFrame(batched_table).write.parquet(
            folder, "overwrite"
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, class_count: int) -> ForestModel:
        """Read the trees written by :meth:`write`."""
        chunks = spark.read.parquet(folder).toArrow().sort_by("number")["content"]
        arrays = np.load(io.BytesIO(b"".join(chunks.to_pylist())))
        return cls(
            ForestNodes(*(arrays[name] for name in ForestNodes._fields)),
            arrays["gains"],
            class_count,
        )

    def _broadcast(self, rows: DataFrame) -> Broadcast:
        return rows.sparkSession.sparkContext.broadcast(tuple(self.nodes))

    def _voted(self, rows: DataFrame, nodes_broadcast: Broadcast) -> DataFrame:
        (num_trees, num_features), num_classes = self.gains.shape, self.class_count

        def compute_votes(block: SparseBlock) -> np.ndarray:
            nodes = ForestNodes(*nodes_broadcast.value)
            matrices = block.dense(
                num_features, _SCORING_CELLS // max(num_trees, num_features // 16) + 1
            )
            return np.vstack(
                [nodes.votes(matrix, num_trees, num_classes) for matrix in matrices]
            ).T

        votes_col = F.col("scores")
        if "votes" in rows.columns:
            votes_col = F.zip_with("votes", votes_col, lambda acc, x: acc + x)
        return (
            with_scores(rows, compute_votes)
            .withColumn("votes", votes_col)
            .drop("scores")
        )


@dataclass(frozen=True)
class StoredForest:
    """A forest persisted in ``folder`` as ``batches`` of trees, which are loaded one at a time."""

    folder: str
    batches: int
    gain_shares: np.ndarray
    class_count: int
    gives_probabilities: ClassVar[bool] = True

    @classmethod
    def of(cls, batches: Iterable[ForestModel], folder: str) -> StoredForest:
        """Write batches to a new ``folder``, consuming them one at a time. Requires at least one."""
        num_written, gain_shares = 0, 0
        for batch in batches:
            batch.write(f"{folder}/batch={num_written}")
            num_written = num_written + 1
            class_count = batch.class_count
            gain_shares += batch.gain_shares
            del batch
        return cls(folder, num_written, gain_shares, class_count)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``scores`` column with the leaf class proportions averaged across trees.

        A stream cannot be materialized between tree batches, so its tasks load all batches at once.
        """
        for batch_index in range(self.batches):
            rows = self._batch(rows.sparkSession, batch_index).add_votes(rows)
        return normalize_votes(rows)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the mean normalised impurity decrease for each ``feature_index``."""
        return _build_importances_df(spark, self.gain_shares)

    def save(self, path: str) -> dict[str, Any]:
        """Copy the batches, one at a time, to a new folder under ``path``.

        Previously saved batches are retained, because a job that loaded them may still read them.
        """
        spark = SparkSession.active()
        folder_name = f"trees-{uuid.uuid4().hex}"
        StoredForest.of(
            (self._batch(spark, n) for n in range(self.batches)),
            f"{path}/{folder_name}",
        )
        return vars(self) | {
            "folder": folder_name,
            "gain_shares": self.gain_shares.tolist(),
        }

    @classmethod
    def load(
        cls, _spark: SparkSession, path: str, document: dict[str, Any]
    ) -> StoredForest:
        """Load a model written by :meth:`save`. Its trees are read lazily from ``path``."""
        folder = f"{path}/{document['folder']}"
        gain_shares = np.array(document["gain_shares"])
        return cls(**document | {"folder": folder, "gain_shares": gain_shares})

    def _batch(self, spark: SparkSession, number: int) -> ForestModel:
        return ForestModel.read(
            spark, f"{self.folder}/batch={number}", self.class_count
        )


def normalize_votes(votes_df: DataFrame) -> DataFrame:
    """Replace the accumulated ``votes`` column with ``scores``, normalised to sum to 1."""
    return votes_df.withColumn("scores", as_shares(F.col("votes"), "double")).drop(
        "votes"
    )


def _build_importances_df(spark: SparkSession, gain_shares: np.ndarray) -> DataFrame:
    importance = gain_shares / (gain_shares.sum() or 1)
    table = pa.table(
        {"feature_index": np.arange(len(importance)), "importance": importance}
    )
    return spark.createDataFrame(table)
