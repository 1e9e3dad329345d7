"""Distributed summation of NumPy arrays using tree aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.tasks import rebatch

_ROWS_PER_BATCH = 4_096
# Each merge sums up to _FAN_IN slices of _SLICE_CELLS elements, which take 32 MB in total.
_FAN_IN = 64
_SLICE_CELLS = 1 << 16


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of the materialized ``rows`` and sum the resulting arrays.

    Each array must have the given ``shape``. Batches are summed within each partition, and the
    partial sums are then tree-aggregated slice by slice in a deterministic order. Only the final
    total is collected to the driver. Empty input returns all zeros.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(batch_fn, rebatch(batches, _ROWS_PER_BATCH)), np.zeros(shape)
        ).ravel()
        for start in range(0, len(total), _SLICE_CELLS):
            buffer = total[start : start + _SLICE_CELLS].tobytes()
            yield pa.record_batch({"start": [start], "cells": [buffer]})

    def merge_slices(slices: pa.Table) -> pa.Table:
        buffer = sum(
            map(np.frombuffer, slices.sort_by("task")["cells"].to_pylist())
        ).tobytes()
        return pa.table(
            {"start": slices["start"][:1], "cells": [buffer], "task": slices["to"][:1]}
        )

    sums = rows.mapInArrow(sum_partition, "start long, cells binary")
    sums = sums.withColumn("task", F.spark_partition_id())
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > 1:
        grouped = sums.withColumn("to", F.floor(F.col("task") / _FAN_IN)).groupBy(
            "start", "to"
        )
        sums = grouped.applyInArrow(merge_slices, "start long, cells binary, task long")
        num_partials = -(-num_partials // _FAN_IN)
    total = np.zeros(shape)
    for start, buffer, _ in sums.collect():
        total.ravel()[start : start + _SLICE_CELLS] += np.frombuffer(buffer)
    return total
