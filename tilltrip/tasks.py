"""Utilities for running NumPy on Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import tilltrip

# Serialize this package's code by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(tilltrip)

_MAX_TRACKED_OBJECTS = 10_000


def for_many_tasks(function: Callable) -> Callable:
    """Wrap a function to reduce its overhead when called by hundreds of short jobs.

    The function is pickled once instead of once per job. Workers run garbage collection after every
    task, so the wrapper also uses ``gc.freeze`` to exclude their imported modules from collection.
    """
    pickled = cloudpickle.dumps(function)

    def wrapper(*args: object) -> object:
        if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
            gc.freeze()
        return pickle.loads(pickled)(*args)

    return wrapper


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows, then any remainder, regardless of input batch size."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def explode_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's row index and the flattened values."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())),
        lists.flatten(),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
