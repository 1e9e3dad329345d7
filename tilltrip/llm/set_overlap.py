"""Connected components by exact Jaccard similarity within candidate groups of any size.

Each group is hash-partitioned into bounded-size blocks, and a task compares one tile of at most two
blocks. The first pass compares every block with the group's first block, which connects nearly all
true duplicates in linear time. The second pass compares against all blocks, but only for documents
that are still outside the group's largest component and could still have a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.columns import optimization_barrier
from tilltrip.llm.links import EDGE_SCHEMA, reduce_to_star_edges, with_component
from tilltrip.operators.components import find_connected_components
from tilltrip.session import broadcast_if_small, materialize, release_unused
from tilltrip.tasks import explode_lists

Sizes = Column | np.ndarray

_COLUMNS_PER_MATMUL = 2048
# A group is split into up to this many blocks before they grow beyond the minimum block size.
_REPARTITION_BLOCKS = 64


@dataclass(frozen=True)
class JaccardVerifier:
    """Connects sets whose Jaccard similarity is at least ``threshold``."""

    threshold: Fraction
    min_block_sets: int = 96
    max_block_sets: int = 1024
    max_block_shingles: int = 1 << 20

    def roots(self, sets: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Map each connected ``doc_id`` to the smallest id in its component.

        ``sets`` must be materialized, with ``doc_id``, ``group`` and distinct ``shingles``.
        ``known_edges`` need no verification and point from a ``node`` to a smaller ``parent``.
        """
        blocked = self._dealt(sets)
        other_blocks = F.sequence(
            F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1
        )
        tiles = F.when(F.col("block") == 0, other_blocks).otherwise(F.array("block"))
        first_pass_edges = self._links(blocked.withColumn("tile", F.explode(tiles)))
        roots = find_connected_components(known_edges.union(first_pass_edges))

        large_groups = blocked.filter(F.col("blocks") > 2)
        if large_groups.isEmpty():
            return roots
        release_unused(sets.sparkSession)
        unresolved = materialize(self._strays(large_groups, roots))
        if unresolved.isEmpty():
            return roots
        second_pass_edges = self._links(
            self._all_tiles(self._dealt(unresolved), large_groups)
        )
        return find_connected_components(roots.union(second_pass_edges))

    def _dealt(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each group, adding its number of ``blocks`` and each set's ``block``."""
        num_blocks = F.greatest(
            F.least(F.count("*") / self.min_block_sets, F.lit(_REPARTITION_BLOCKS)),
            F.count("*") / self.max_block_sets,
            F.sum(F.size("shingles")) / self.max_block_shingles,
        )
        block_counts = sets.groupBy("group").agg(F.ceil(num_blocks).alias("blocks"))
        joined = sets.join(broadcast_if_small(block_counts), "group")
        return joined.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))

    def _strays(self, sets: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the sets outside their group's largest component that could still have a match."""
        sets = sets.withColumn("key", F.xxhash64("doc_id", "shingles"))
        set_sizes = sets.select(
            "group", "doc_id", "key", F.size("shingles").cast("long").alias("size")
        )
        labelled = materialize(with_component(set_sizes, "doc_id", roots))
        component_stats = labelled.groupBy("group", "component").agg(
            F.count("*").alias("members"), F.min("size").alias("size")
        )
        group_stats = component_stats.groupBy("group").agg(
            F.max_by("component", "members").alias("largest"),
            F.min("size").alias("least_size"),
        )
        outside_largest = labelled.join(
            broadcast_if_small(group_stats), "group"
        ).filter("component != largest")

        # Shingles exclusive to one set in the group cannot be part of any intersection.
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        min_union = F.col("size") + F.greatest(
            F.col("least_size") - max_overlap, F.lit(0)
        )
        with_counts = outside_largest.join(
            _count_exclusive_shingles(sets), "key", "left"
        )
        candidate_keys = broadcast_if_small(
            with_counts.filter(self._is_link(max_overlap, min_union)).select("key")
        )
        unresolved = sets.join(candidate_keys, "key", "semi").withColumnRenamed(
            "blocks", "other_blocks"
        )
        return unresolved.drop("block")

    @staticmethod
    def _all_tiles(unresolved: DataFrame, sets: DataFrame) -> DataFrame:
        """Pair every block of unresolved sets with every block of the same group."""
        block_counts = unresolved.groupBy("group").agg(
            F.max("blocks").alias("other_blocks")
        )
        sets = sets.join(broadcast_if_small(block_counts), "group")

        def explode_tiles(df: DataFrame, *tile_cols: str) -> DataFrame:
            other_blocks = F.sequence(F.lit(0), F.col("other_blocks") - 1)
            df = df.withColumn("other", F.explode(other_blocks))
            return df.select(
                "group", F.array(*tile_cols).alias("tile"), "doc_id", "shingles"
            )

        return explode_tiles(unresolved, "block", "other").union(
            explode_tiles(sets, "other", "block")
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            set_indices, shingles = explode_lists(tile["shingles"])
            sizes = np.bincount(set_indices)
            overlaps = intersection_sizes(set_indices, shingles.to_numpy(), len(tile))
            left, right = self._is_link(
                overlaps, sizes[:, None] + sizes - overlaps
            ).nonzero()
            return pa.table(
                reduce_to_star_edges(tile["doc_id"].to_numpy(), left, right)
            )

        tiles = tiled.select("group", "tile", "doc_id", "shingles").groupBy(
            "group", "tile"
        )
        return tiles.applyInArrow(find_edges, EDGE_SCHEMA)

    def _is_link(self, intersection: Sizes, union: Sizes) -> Sizes:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def intersection_sizes(
    set_indices: np.ndarray, elements: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return a strictly upper triangular matrix of pairwise set intersection sizes.

    Rare elements are counted pair by pair, and common elements by matrix multiplication.
    """
    order = np.argsort(elements, kind="stable")
    set_indices = set_indices[order]
    elements = elements[order]
    columns = np.cumsum(np.append(False, elements[1:] != elements[:-1]))
    is_common = np.bincount(columns)[columns] > max(num_sets // 64, 2)
    sizes = np.zeros((num_sets, num_sets), np.int64)

    rare_sets = set_indices[~is_common]
    rare_columns = np.append(columns[~is_common], -1)
    lag = 1
    left = np.arange(len(rare_sets))
    while len(left := left[rare_columns[left] == rare_columns[left + lag]]):
        np.add.at(sizes.ravel(), rare_sets[left] * num_sets + rare_sets[left + lag], 1)
        lag += 1

    set_indices = set_indices[is_common]
    columns = np.unique(columns[is_common], return_inverse=True)[1]
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_MATMUL]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return np.triu(sizes, 1)


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count, as ``private``, the shingles of each ``key`` found in no other set of its group."""
    keyed = sets.select(
        "group", "shingles", optimization_barrier(F.col("key")).alias("key")
    )
    return (
        keyed.select("group", "key", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("key").alias("key"))
        .filter("holders = 1")
        .groupBy("key")
        .agg(F.count("*").alias("private"))
    )
