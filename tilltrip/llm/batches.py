"""Vectorised work on the Arrow batches of text that a task receives."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tilltrip.tasks import lengths_to_offsets, explode_lists

MAX_SLICE_BYTES = 1 << 21
MAX_SLICE_ROWS = 1 << 12


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Cut a column into runs of at most ``max_bytes``. A longer text is a run of its own."""
    ends = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """A task's batches, cut by the size of one column so that work arrays stay small."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_text_slices(batch[column], max_bytes))
        _release_free_memory()
    _release_free_memory()


def _release_free_memory() -> None:
    """Allocators keep what was freed, and an idle worker would deny it to the executor."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as an Arrow list column."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(content: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of the bytes of ``content`` as an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the offsets of its rows in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values``. An empty run sums to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    return sums


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The row number of every word, and the words. ASCII white space separates words."""
    rows, words = explode_lists(pc.ascii_split_whitespace(texts.fill_null("")))
    filled = pc.binary_length(words).to_numpy() > 0
    if not filled.all():
        rows, words = rows[filled], words.filter(filled)
    return rows, words.dictionary_encode()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
