"""Order-preserving sharding that co-locates identical texts and minimises the largest shard.

Identical texts are grouped, and groups are ordered by their first document. A binary search finds
the minimum capacity at which greedy packing fits into the requested number of shards. The groups
stay in Spark: the driver holds one total per page of groups and fetches only the pages that contain
a shard boundary.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.columns import hash128
from tilltrip.operators.ordering import with_position
from tilltrip.session import broadcast_if_small, materialize
from tilltrip.sources.folders import write_json
from tilltrip.tasks import lengths_to_offsets

# Maximum number of group sizes cached on the driver during the search.
_MAX_COLLECTED_GROUPS = 4_000_000


def assign_shards(
    documents: DataFrame, num_shards: int, *extra_cols: Column
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``shard``, consecutive ``slot`` and ``extra_cols``.

    The size is the UTF-8 length of ``text`` plus one for a separator. Null text is treated as
    empty. Duplicate rows each get a slot, and null ids sort first in their group. A shard is empty
    only if there are fewer groups than shards, and empty input returns no rows. A very long text is
    never split, so the capacity is at least its size; only its length and hash are shuffled.
    """
    _validate_shard_count(num_shards)
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(
        _with_size_and_digest(documents, row_id, F.struct(*extra_cols).alias("carried"))
    )
    groups = _group_by_digest(rows)
    boundaries = _find_balanced_boundaries(_GroupPrefixSums(groups), num_shards)

    grouped = rows.join(groups.select("digest", "group"), "digest").drop("digest")
    indexed = with_position(grouped, "group", "doc_id", "row")
    indexed = indexed.withColumn(
        "shard", _bisect_boundaries(F.col("group"), boundaries)
    )
    shard_starts = indexed.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    joined = indexed.join(F.broadcast(shard_starts), "shard")
    return joined.select("doc_id", "size", "shard", slot, "carried.*")


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write full rows to the new directory ``path``, sharded as in :func:`assign_shards`.

    ``documents/shard=N`` holds Parquet files that yield rows in slot order when read in name order.
    A shard, or a large group, may be written by multiple tasks. An existing ``shard`` column is
    replaced. ``manifest.json`` is written last and lists every shard's size, including empty ones.
    """
    _validate_shard_count(num_shards)
    groups = _group_by_digest(_with_size_and_digest(documents))
    prefix_sums = _GroupPrefixSums(groups)
    boundaries = _find_balanced_boundaries(prefix_sums, num_shards)

    full_rows = _with_size_and_digest(
        documents.drop("shard"), F.struct("*").alias("document")
    )
    ordered = (
        full_rows.join(broadcast_if_small(groups.select("digest", "group")), "digest")
        .repartitionByRange("group", "doc_id")
        .withColumn("shard", _bisect_boundaries(F.col("group"), boundaries))
        .sortWithinPartitions("shard", "group", "doc_id")
    )
    ordered.select("document.*", "shard").write.partitionBy("shard").parquet(
        f"{path}/documents"
    )
    offsets = [0, *map(prefix_sums.before, boundaries), prefix_sums.total]
    manifest = {"shard_sizes": np.diff(offsets).tolist()}
    write_json(documents.sparkSession, f"{path}/manifest.json", manifest)


def _validate_shard_count(num_shards: int) -> None:
    if num_shards < 1:
        raise ValueError("There must be at least one shard")


def _with_size_and_digest(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    return documents.select("doc_id", size, hash128(text).alias("digest"), *extra_cols)


def _group_by_digest(df: DataFrame) -> DataFrame:
    """Sum ``size`` per ``digest`` and assign a ``group`` index ordered by smallest ``doc_id``."""
    totals = df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.sum("size").alias("size")
    )
    return with_position(totals, "first", "digest").withColumnRenamed(
        "position", "group"
    )


class _GroupPrefixSums:
    """Paged prefix sums of the ordered group sizes. Boundary ``n`` lies just before group ``n``."""

    def __init__(self, groups: DataFrame):
        self.count = groups.count()
        self._page_size = isqrt(self.count) + 1
        page = F.floor(F.col("group") / self._page_size).alias("page")
        self._groups = groups.select(page, "group", "size")
        page_stats = sorted(
            self._groups.groupBy("page").agg(F.sum("size"), F.max("size")).collect()
        )
        self._page_starts = lengths_to_offsets(
            np.array([size for _, size, _ in page_stats], np.int64)
        )
        self._fetched: dict[int, np.ndarray] = {}
        self.total = int(self._page_starts[-1])
        self.largest = max((max_size for _, _, max_size in page_stats), default=0)

    def before(self, boundary: int) -> int:
        """Return the total size of all groups before ``boundary``."""
        if boundary >= self.count:
            return self.total
        page, index = divmod(boundary, self._page_size)
        return int(self._totals(page, [])[index])

    def last_cut_within(self, size: int, stride: int = 0) -> int:
        """Return the last boundary whose prefix sum is at most ``size``, or -1 if there is none.

        ``stride`` is the expected step between lookups, used to prefetch their pages in one job.
        """
        if not 0 <= size < self.total:
            return -1 if size < 0 else self.count
        lookahead = (
            range(size, self.total if stride > 0 else -1, stride) if stride else [size]
        )
        lookahead = lookahead[: max(_MAX_COLLECTED_GROUPS // self._page_size, 1)]
        page, *prefetch_pages = (
            np.searchsorted(self._page_starts, lookahead, "right") - 1
        ).tolist()
        index = (
            int(np.searchsorted(self._totals(page, prefetch_pages), size, "right")) - 1
        )
        return page * self._page_size + index

    def _totals(self, page: int, prefetch_pages: list[int]) -> np.ndarray:
        if page not in self._fetched:
            pages_to_fetch = {page, *prefetch_pages}
            if (
                len(self._fetched) + len(pages_to_fetch)
            ) * self._page_size > _MAX_COLLECTED_GROUPS:
                self._fetched.clear()
            table = (
                self._groups.filter(F.col("page").isin(pages_to_fetch))
                .toArrow()
                .sort_by("group")
            )
            page_ids, starts = np.unique(table["page"].to_numpy(), return_index=True)
            for page_id, sizes in zip(
                page_ids, np.split(table["size"].to_numpy(), starts[1:])
            ):
                self._fetched[page_id] = self._page_starts[
                    page_id
                ] + lengths_to_offsets(sizes)
        return self._fetched[page]


def _find_min_capacity(prefix_sums: _GroupPrefixSums, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = prefix_sums.before(
                prefix_sums.last_cut_within(offset + capacity, capacity)
            )
        return offset == prefix_sums.total

    avg_shard_size = -(-prefix_sums.total // num_shards)
    low = max(avg_shard_size, prefix_sums.largest)
    high = avg_shard_size + prefix_sums.largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle + 1, high)
    return low


def _find_balanced_boundaries(
    prefix_sums: _GroupPrefixSums, num_shards: int
) -> list[int]:
    """Choose shard boundaries within the minimum capacity, preferring evenly sized shards.

    Filling every shard to capacity would leave the last ones underfilled if a group is very large.
    """
    capacity = _find_min_capacity(prefix_sums, num_shards)
    # Pack backwards: earliest[n] is the first boundary from which the rest fits into n shards.
    earliest = [prefix_sums.count]
    for _ in range(num_shards - 1):
        last_infeasible = prefix_sums.last_cut_within(
            prefix_sums.before(earliest[-1]) - capacity - 1, -capacity
        )
        earliest.append(last_infeasible + 1)

    boundaries, boundary = [], 0
    for remaining in range(num_shards - 1, 0, -1):
        offset = prefix_sums.before(boundary)
        target_size = (prefix_sums.total - offset) // (remaining + 1)
        lower = prefix_sums.last_cut_within(offset + target_size, target_size)
        nearest = min(
            lower,
            lower + 1,
            key=lambda n: abs(prefix_sums.before(n) - offset - target_size),
        )
        latest = min(
            prefix_sums.last_cut_within(offset + capacity, capacity),
            prefix_sums.count - remaining,
        )
        boundary = max(min(nearest, latest), earliest[remaining], boundary + 1)
        boundaries.append(boundary)
    return boundaries


def _bisect_boundaries(group: Column, boundaries: list[int], offset: int = 0) -> Column:
    """Build a binary search expression counting the sorted ``boundaries`` at or below ``group``."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    right = _bisect_boundaries(group, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(
        group < boundaries[middle],
        _bisect_boundaries(group, boundaries[:middle], offset),
    ).otherwise(right)
