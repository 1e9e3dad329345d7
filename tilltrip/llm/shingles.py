"""Sets of hashed word shingles, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tilltrip.llm.batches import hash_strings, to_list_array, split_batches, split_words
from tilltrip.tasks import lengths_to_offsets, splitmix64_hash

SIGNATURE_LENGTH = 128
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    row_indices, words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.dictionary).take(words.indices.to_numpy())
    word_counts = np.bincount(row_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts)
    remaining_words = offsets[1:].take(row_indices) - np.arange(len(row_indices))

    shingle_hashes = word_hashes.copy()
    for shift in range(1, width):
        shingle_hashes *= _ROLLING_HASH_MULTIPLIER
        shingle_hashes[:-shift] += word_hashes[shift:] * (
            remaining_words[:-shift] > shift
        )
    shingle_hashes = splitmix64_hash(shingle_hashes)
    ends = offsets[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingle_hashes[start:end])
        for start, end in zip(offsets, ends)
    ]


def with_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its set of hashed ``shingles``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            column = to_list_array(
                np.concatenate(sets).view(np.int64), [*map(len, sets)]
            )
            yield batch.drop_columns("text").append_column("shingles", column)

    schema = f"{documents.drop('text').schema.toDDL()}, shingles array<long>"
    return documents.mapInArrow(shingle_batches, schema)


def compute_minhash_sketches(documents: DataFrame, width: int, seed: int) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, a 128-bit set ``digest`` and its ``signature``.

    Each signature element is a 16-bit hash of the minimum shingle under one random permutation.
    """
    rng = np.random.default_rng(seed)
    multipliers, increments = rng.integers(
        1 << 32, size=(2, SIGNATURE_LENGTH, 1), dtype=np.uint32
    )
    multipliers |= 1

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_CHUNK
            ].astype(np.uint32)
            permuted += increments
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            min_hashes = np.concatenate([*map(compute_signature, sets)]).astype(
                np.uint64
            )
            signatures = splitmix64_hash(min_hashes).astype(np.int16)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [*map(len, sets)],
                    "digest": [*map(xxhash.xxh3_128_digest, sets)],
                    "signature": to_list_array(
                        signatures, [SIGNATURE_LENGTH] * len(sets)
                    ),
                }
            )

    texts = documents.select(documents["doc_id"].cast("long"), "text")
    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature array<short>",
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
