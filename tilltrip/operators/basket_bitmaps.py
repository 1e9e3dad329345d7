"""Support counting for candidate itemsets without enumerating them per visit.

Each task converts a block of baskets into one bitmap per item, with a bit per visit. An itemset's
support is the popcount of the bitwise AND of its items' bitmaps. Spark sums the per-task counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.tasks import lengths_to_offsets, rebatch, explode_lists

BLOCK_VISITS = 1 << 16
_BLOCK_BITS = 1 << 28


def count_candidates(baskets: DataFrame, families: DataFrame) -> DataFrame:
    """Count the ``visits`` that contain each candidate itemset, returned as ``items``.

    A candidate is a family's prefix (``stem``) plus any two of its suffix items (``ends``).
    ``baskets`` has one array column. ``families`` must be materialized, with unique ``family`` ids
    and prefixes of equal length. Every task receives all families and keeps a count per candidate.
    """
    table = families.toArrow()
    (_, prefix_items), (family_rows, suffix_items) = explode_lists(
        table["stem"]
    ), explode_lists(table["ends"])
    items = pa.concat_arrays([prefix_items, suffix_items]).unique()
    family_ids = table["family"].to_numpy()
    prefixes = pc.index_in(prefix_items, items).to_numpy().reshape(len(table), -1)
    suffixes = pc.index_in(suffix_items, items).to_numpy()
    bounds = lengths_to_offsets(np.bincount(family_rows))
    # Each suffix item has a contiguous slice of counts, one per later suffix item in its family.
    offsets = lengths_to_offsets(bounds[family_rows + 1] - np.arange(len(suffixes)) - 1)
    block_visits = min(BLOCK_VISITS, _BLOCK_BITS // len(items) + 1)

    def count_support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for block in rebatch(batches, block_visits):
            bitmaps = _build_item_bitmaps(block.column(0), items, prefixes.shape[1] + 2)
            for prefix, start, stop in zip(prefixes, bounds, bounds[1:]):
                matches = bitmaps[suffixes[start:stop]] & np.bitwise_and.reduce(
                    bitmaps[prefix]
                )
                for i, offset in enumerate(offsets[start : stop - 1]):
                    popcounts = np.bitwise_count(matches[i] & matches[i + 1 :])
                    counts[offset : offset + len(popcounts)] += popcounts.sum(
                        axis=1, dtype=np.uint32
                    )
        nonzero = np.flatnonzero(counts)
        suffix_idx = offsets.searchsorted(nonzero, side="right") - 1
        first = suffix_idx - bounds[family_rows[suffix_idx]]
        columns = (
            family_ids[family_rows[suffix_idx]],
            first,
            first + 1 + nonzero - offsets[suffix_idx],
            counts[nonzero],
        )
        yield pa.record_batch(list(columns), ["family", "first", "second", "visits"])

    partials = baskets.mapInArrow(
        count_support, "family long, first long, second long, visits long"
    )
    totals = partials.groupBy("family", "first", "second").agg(
        F.sum("visits").alias("visits")
    )
    suffix_pair = F.array(*(F.col("ends")[F.col(name)] for name in ("first", "second")))
    joined = totals.join(F.broadcast(families), "family")
    return joined.select(F.concat("stem", suffix_pair).alias("items"), "visits")


def _build_item_bitmaps(
    baskets: pa.ChunkedArray, items: pa.Array, min_items: int
) -> np.ndarray:
    """Build a 64-bit-word bitmap per item, over baskets with at least ``min_items`` of them."""
    basket_idx, basket_items = explode_lists(baskets)
    item_idx = pc.index_in(basket_items, items).fill_null(-1).to_numpy()
    is_eligible = (
        np.bincount(basket_idx[item_idx >= 0], minlength=len(baskets)) >= min_items
    )
    mask = (item_idx >= 0) & is_eligible[basket_idx]
    words, bits = np.divmod((is_eligible.cumsum() - 1)[basket_idx[mask]], 64)
    bitmaps = np.zeros((len(items), is_eligible.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (item_idx[mask], words), 1 << bits.astype(np.uint64))
    return bitmaps
