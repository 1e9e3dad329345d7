"""Candidate generation for a set similarity join, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node selects a MinHash coordinate by hashing its path and partitions its documents by their
token at that coordinate, so similar documents tend to land in the same child. Small nodes are
compared by brute force. Large nodes are split along several independent branches, unless their
documents are too similar for splitting to separate them. Enough independent trees are built to
reach the target recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import array_sum
from tilltrip.llm.links import EDGE_SCHEMA, reduce_to_star_edges
from tilltrip.llm.shingles import SIGNATURE_LENGTH
from tilltrip.session import broadcast_if_small, materialize
from tilltrip.tasks import explode_lists

# Number of tree levels descended in each pass over the data.
LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest that finds a pair at exactly ``threshold`` Jaccard similarity with probability ``recall``.

    This probability holds at any depth and accounts for MinHash estimation error. Pairs that are
    more similar, or that reach a leaf early, have a much lower false negative rate.
    """

    threshold: float = 0.75
    recall: float = 0.9999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair.

        This cutoff uses up to a tenth of the false negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    @cached_property
    def branches(self) -> int:
        """Branching factor for large nodes.

        It is high enough that each candidate pair is expected to stay together in more than one
        branch.
        """
        return int((SIGNATURE_LENGTH / self.min_agreement) ** LEVELS_PER_PASS) + 1

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees for the target recall, even if a pair never reaches a leaf."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        p_collision = (match_counts / SIGNATURE_LENGTH) ** LEVELS_PER_PASS
        p_survival = (match_counts >= self.min_agreement).astype(float)
        for _ in range(200):
            p_survival = 1 - (1 - p_collision * p_survival) ** self.branches
        p_miss = 1 - p_collision * p_survival
        return next(
            n
            for n in count(1)
            if self._agreement_chances @ p_miss**n <= 1 - self.recall
        )

    @property
    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def candidate_edges(self, signatures_df: DataFrame) -> DataFrame:
        """Return edges connecting all candidates among materialized ``doc_id``/``signature`` rows.

        Each node emits fewer edges than it has documents, regardless of its candidate pair count.
        """
        roots_df = signatures_df.withColumn("node", F.lit(self.seed))
        members = self._shared_nodes(_descend(roots_df, self.trees))
        edge_dfs, leaf_dfs = [], []
        while True:
            is_leaf = F.col("size") <= self.leaf_size
            leaf_dfs.append(members.filter(is_leaf))
            non_leaf_df = members.filter(~is_leaf)
            if non_leaf_df.isEmpty():
                break
            with_signatures_df = materialize(non_leaf_df.join(signatures_df, "doc_id"))
            with_density_df = with_signatures_df.join(
                broadcast_if_small(self._densities(with_signatures_df)), "node"
            )
            dense_df = with_density_df.filter(
                F.col("is_dense") & (F.col("doc_id") > F.col("first"))
            )
            edge_dfs.append(dense_df.select("doc_id", "first").toDF("node", "parent"))
            members = self._shared_nodes(
                _descend(with_density_df.filter(~F.col("is_dense")), self.branches)
            )
        leaf_edges_df = self._compare(
            reduce(DataFrame.union, leaf_dfs).join(signatures_df, "doc_id")
        )
        return reduce(DataFrame.union, edge_dfs, leaf_edges_df)

    def _shared_nodes(self, members: DataFrame) -> DataFrame:
        """Add each node's ``size``, drop singleton nodes and deduplicate identical leaves."""
        size = F.count("*").alias("size")
        content_hash = F.bit_xor(F.xxhash64("doc_id")).alias("content")
        nodes_df = (
            members.groupBy("node").agg(size, content_hash).filter(F.col("size") > 1)
        )
        is_leaf = F.col("size") <= self.leaf_size
        dedup_key = (
            F.when(is_leaf, F.col("content")).otherwise(F.col("node")).alias("identity")
        )
        distinct_nodes_df = (
            nodes_df.groupBy(dedup_key, "size")
            .agg(F.min("node").alias("node"))
            .drop("identity")
        )
        return materialize(members.join(broadcast_if_small(distinct_nodes_df), "node"))

    def _densities(self, members: DataFrame) -> DataFrame:
        """Return each node's minimum ``doc_id`` (``first``) and an ``is_dense`` flag.

        A node is dense if splitting it would retain more than half of its pairs. Mapping each token's
        parity to +1 or -1, the squared mean estimates the fraction of pairs that match on a
        coordinate. All coordinates are used, since estimating from a few could split a node forever.
        """
        odd_counts_sql = ", ".join(
            f"sum(signature[{n}] & 1)" for n in range(SIGNATURE_LENGTH)
        )
        nodes_df = members.groupBy("node").agg(
            F.min("doc_id").alias("first"),
            F.count("*").alias("size"),
            F.expr(f"array({odd_counts_sql})").alias("odd_tokens"),
        )
        match_rates = F.transform(
            "odd_tokens", lambda odd_count: (2 * odd_count / F.col("size") - 1) ** 2
        )
        similarity = array_sum(match_rates, "double") / SIGNATURE_LENGTH
        is_dense = (self.branches * similarity**LEVELS_PER_PASS > 0.5).alias("is_dense")
        return nodes_df.select("node", "first", is_dense)

    def _compare(self, leaves_df: DataFrame) -> DataFrame:
        """Compare signatures pairwise within each leaf and return edges connecting the matches."""
        min_agreement = self.min_agreement

        def compare_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf_indices, members = explode_lists(batch["members"])
                tokens = members.field("signature").flatten().to_numpy()
                tokens = tokens.reshape(-1, SIGNATURE_LENGTH)
                remaining_in_leaf = (
                    np.searchsorted(leaf_indices, leaf_indices, "right")
                    - np.arange(len(leaf_indices))
                    - 1
                )
                pairs = [np.empty((2, 0), int)]
                for offset in range(1, remaining_in_leaf.max(initial=0) + 1):
                    left = np.flatnonzero(remaining_in_leaf >= offset)
                    match_counts = (tokens[left] == tokens[left + offset]).sum(
                        axis=1, dtype=np.uint8
                    )
                    matched = left[match_counts >= min_agreement]
                    pairs.append([matched, matched + offset])
                yield reduce_to_star_edges(
                    members.field("doc_id").to_numpy(), *np.hstack(pairs)
                )

        members = F.collect_list(F.struct("doc_id", "signature")).alias("members")
        return (
            leaves_df.groupBy("node")
            .agg(members)
            .mapInArrow(compare_batches, EDGE_SCHEMA)
        )


def _descend(members: DataFrame, ways: int) -> DataFrame:
    """Move each document ``LEVELS_PER_PASS`` levels down along ``ways`` independent branches."""
    members = members.withColumn("way", F.explode(F.sequence(F.lit(1), F.lit(ways))))
    members = members.withColumn("node", F.xxhash64("node", "way"))
    for _ in range(LEVELS_PER_PASS):
        members = members.withColumn("node", F.xxhash64("node", _selected_token()))
    return members.select("doc_id", "node")


def _selected_token() -> Column:
    return F.col("signature")[F.pmod("node", F.lit(SIGNATURE_LENGTH)).cast("int")]
