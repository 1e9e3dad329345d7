"""Training data, and repeated aggregation passes over it.

The learners pass over the same rows up to hundreds of times. Like MLlib, they keep the rows as a
cached RDD of packed blocks, because a DataFrame pass would plan and convert them again each time.
A pass emits only per-block aggregates, never the rows themselves.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.models.blocks import INTERCEPT_FEATURE, SparseBlock, encode_run_keys
from tilltrip.operators.sampling import sample_keys
from tilltrip.session import get_shared_folder
from tilltrip.tasks import for_many_tasks, rebatch

BLOCK_ROWS = 32_000
# Smaller tasks are dominated by start-up overhead; larger ones are slow to recompute on failure.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000
# Start-up overhead is minor at this many rows, so such tasks may outnumber the cores.
LONG_TASK_ROWS = 150_000
# Maximum number of partial sums merged at each node of the tree reduction.
MERGE_FAN_IN = 16
# Maximum bytes that all tasks send to the driver per aggregate. Larger ones stay on the executors.
MAX_FETCHED_BYTES = 1 << 20
# Recovering a lost block from its last checkpoint replays fewer updates than this.
UPDATES_PER_CHECKPOINT = 6
MAX_SPLIT_CANDIDATES = 5_000_000

_BYTES_PER_PART = 16 << 20
# A union of shuffled RDDs preserves partitioning only if they share one partition function object.
_GET_PARTITION_ID = itemgetter(0)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with ``indices``, ``units`` and a zero-based class ``label``.

    ``visits`` is the row count. ``side_by_side`` is the number of training sets that are fitted
    concurrently and share the cores.
    """

    rows: DataFrame
    visits: int
    feature_count: int
    class_count: int
    side_by_side: int = 1

    def sampled(self, visits: int, seed: int) -> TrainingSet:
        """Return a materialized sample of at most ``visits`` rows, by seeded hash of visit id."""
        if self.visits <= visits:
            return self
        return replace(
            self, rows=sample_keys(self.rows, "visit_id", visits, seed), visits=visits
        )

    def weighted(self) -> DataFrame:
        """Deduplicate rows, with their visit count as ``weight``. Small baskets recur often.

        Learners sort rows by ``key``, so that a fit does not depend on shuffle order.
        """
        dedup_columns = ("indices", "units", "label")
        distinct = self.rows.groupBy(*dedup_columns).agg(F.count("*").alias("weight"))
        return distinct.withColumn("key", F.xxhash64(*dedup_columns))

    def split_candidates(self) -> np.ndarray:
        """Return the sorted run keys of the intercept and every observed (feature, value) pair."""
        observed = self.rows.select(
            F.inline(F.arrays_zip("indices", "units"))
        ).distinct()
        table = observed.limit(MAX_SPLIT_CANDIDATES + 1).toArrow()
        if len(table) > MAX_SPLIT_CANDIDATES:
            raise ValueError(
                f"Found more than {MAX_SPLIT_CANDIDATES:,} features and values"
            )
        keys = encode_run_keys(table["indices"].to_numpy(), table["units"].to_numpy())
        return np.unique(np.append(keys, encode_run_keys(INTERCEPT_FEATURE, 1.0)))


class ExampleBlock(NamedTuple):
    """A block of training rows, with the per-row state that a learner keeps between passes."""

    block: SparseBlock
    labels: np.ndarray
    weights: np.ndarray
    state: np.ndarray | float = 0.0


class CachedTrainingBlocks:
    """Context manager that caches the blocks of a training set.

    Blocks are also checkpointed to the shared folder, so recovery from executor loss is cheap.
    ``effort`` is the relative compute cost per row: a higher value allows fewer rows per task.
    """

    def __init__(self, training: TrainingSet, effort: int = 1) -> None:
        get_shared_folder(training.rows.sparkSession)
        num_tasks = _choose_task_count(training, effort, training.side_by_side)
        serialized = (
            training.weighted()
            .repartition(num_tasks, "key")
            .sortWithinPartitions("key")
            .mapInArrow(_serialize_blocks, "examples binary")
        )
        self._merge_depth = math.ceil(math.log(num_tasks, MERGE_FAN_IN))
        self._superseded: list[RDD] = []
        self._updates = 0
        self.tasks = num_tasks
        self.fetched_per_task = MAX_FETCHED_BYTES / _choose_task_count(
            training, effort, fits=1
        )
        self._keep(serialized.rdd.map(lambda row: pickle.loads(row.examples)))

    def __enter__(self) -> CachedTrainingBlocks:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._superseded.append(self._blocks)
        self.release()

    def total(
        self,
        map_fn: Callable[..., np.ndarray],
        *args: object,
        merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    ) -> np.ndarray:
        """Call ``map_fn(examples, *args)`` on every block and merge the results."""
        mapper = _adapt_to_cached_tuples(map_fn)
        partials = self._blocks.map(lambda block: mapper(block, *args))
        total = partials.treeReduce(merge, self._merge_depth)
        self.release()
        return total

    def task_totals(self, map_fn: Callable[..., np.ndarray], *args: object) -> RDD:
        """Sum ``map_fn(examples, *args)`` within each non-empty partition."""
        mapper = _adapt_to_cached_tuples(map_fn)

        def sum_partition(blocks: Iterable[tuple]) -> Iterator[np.ndarray]:
            partials = (mapper(block, *args) for block in blocks)
            if (first := next(partials, None)) is not None:
                yield reduce(np.add, partials, first)

        return self._blocks.mapPartitions(sum_partition)

    def by_part(
        self,
        map_fn: Callable[..., Iterable[tuple[int, object]]],
        finalize_fn: Callable[..., object],
        num_partitions: int,
        *args: object,
    ) -> list:
        """Run a partitioned aggregation, for sums that are too large for one machine.

        ``map_fn(examples, *args)`` yields (partition id, partial result) pairs, which are shuffled.
        Return ``finalize_fn(partials, *args)`` for each non-empty partition, in order.
        """
        mapper = _adapt_to_cached_tuples(map_fn)
        finalizer = for_many_tasks(finalize_fn)
        partials = self._blocks.flatMap(lambda block: mapper(block, *args))
        partitions = (
            partials.partitionBy(num_partitions, int).values().glom().filter(len)
        )
        results = partitions.map(
            lambda partition: finalizer(partition, *args)
        ).collect()
        self.release()
        return results

    def update(self, update_fn: Callable[..., np.ndarray], *args: object) -> None:
        """Set every block's state to ``update_fn(examples, *args)``, lazily on the next pass."""
        updater = _adapt_to_cached_tuples(update_fn)
        self._superseded.append(self._blocks)
        self._updates += 1
        self._keep(self._blocks.map(lambda block: (*block[:3], updater(block, *args))))

    def release(self) -> None:
        """Unpersist the blocks that a completed pass has replaced with updated ones."""
        while self._superseded:
            self._superseded.pop().unpersist()

    def _keep(self, blocks: RDD) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()


class PassAggregates:
    """Context manager that holds the aggregates of a few passes.

    Aggregates are arrays of the same ``length``, with ``size`` bytes in total. Every task produces
    partial sums of that size. Unless those are small enough to collect, they are partitioned along
    their first axis and merged on the executors, and the driver receives only the final result of
    each partition.
    """

    def __init__(
        self, cached_blocks: CachedTrainingBlocks, length: int, size: int
    ) -> None:
        self._passes = cached_blocks
        self._is_tiny = size <= cached_blocks.fetched_per_task
        merged_bytes = min(cached_blocks.tasks, MERGE_FAN_IN) * size
        self._parts = min(length, math.ceil(merged_bytes / _BYTES_PER_PART))
        self._fetched: list[np.ndarray] = []
        self._shuffled: list[RDD] = []

    def __enter__(self) -> PassAggregates:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self._shuffled:
            self._shuffled.pop().cleanShuffleDependencies()

    def add(self, map_fn: Callable[..., np.ndarray], *args: object) -> None:
        """Append an aggregate: the sum of ``map_fn(examples, *args)`` over all blocks."""
        if self._is_tiny:
            self._fetched.append(self._passes.total(map_fn, *args))
            return
        num_partitions = self._parts
        agg_index = len(self._shuffled)
        num_tasks = self._passes.tasks

        def split_totals(task_id: int, totals: Iterable[np.ndarray]) -> Iterator[tuple]:
            for total in totals:
                for partition_id, chunk in enumerate(
                    np.array_split(total, num_partitions)
                ):
                    yield (partition_id, agg_index, task_id), chunk

        def key_by_merge_group(record: tuple) -> tuple:
            (partition_id, _, task_id), chunk = record
            return (partition_id, agg_index, task_id // MERGE_FAN_IN), chunk

        chunks = self._passes.task_totals(map_fn, *args).mapPartitionsWithIndex(
            split_totals
        )
        while num_tasks > MERGE_FAN_IN:
            num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
            chunks = chunks.map(key_by_merge_group).reduceByKey(
                np.add, num_tasks * num_partitions
            )
        self._shuffled.append(chunks.partitionBy(num_partitions, _GET_PARTITION_ID))

    def conclude(self, finalize_fn: Callable[..., object], *args: object) -> list:
        """Return ``finalize_fn(totals, *args)`` per partition of the totals so far, in order."""
        if self._is_tiny:
            return [finalize_fn(self._fetched, *args)]
        finalizer = _on_totals(finalize_fn)
        num_aggregates = len(self._shuffled)

        def merge_partition(chunks: Iterable[tuple]) -> Iterator[object]:
            totals = [0] * num_aggregates
            for (_, agg_index, _), chunk in sorted(chunks, key=itemgetter(0)):
                totals[agg_index] += chunk
            yield finalizer(totals, *args)

        results = (
            reduce(RDD.union, self._shuffled).mapPartitions(merge_partition).collect()
        )
        self._passes.release()
        return results


def _choose_task_count(training: TrainingSet, effort: int, fits: int) -> int:
    """Return the number of tasks per pass when ``fits`` concurrent fits share the cores."""
    cores = training.rows.sparkSession.sparkContext.defaultParallelism
    short_tasks = min(
        math.ceil(cores / fits), effort * training.visits // MIN_TASK_ROWS
    )
    long_tasks = min(cores, effort * training.visits // LONG_TASK_ROWS)
    return max(2, short_tasks, long_tasks, math.ceil(training.visits / MAX_TASK_ROWS))


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, BLOCK_ROWS):
        block = SparseBlock.of(table["indices"], table["units"])
        payload = (tuple(block), table["label"].to_numpy(), table["weight"].to_numpy())
        yield pa.record_batch({"examples": [pickle.dumps(payload)]})


@cache
def _adapt_to_cached_tuples(
    function: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    """Wrap a function of :class:`ExampleBlock` to accept the plain tuples held in the cache."""

    def wrapper(cached: tuple, *args: object) -> np.ndarray:
        return function(ExampleBlock(SparseBlock(*cached[0]), *cached[1:]), *args)

    return for_many_tasks(wrapper)


_on_totals = cache(for_many_tasks)
