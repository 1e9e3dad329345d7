"""Exact counts of all frequent word n-grams, without shuffling the text of the rare ones.

The first pass hash-partitions all n-grams, and each partition merges its counts into a Misra-Gries
summary. The summary's capacity exceeds the partition's total count (mass) divided by the threshold,
so every frequent n-gram remains a candidate. The second pass reconstructs the candidates' text and
counts them exactly. Hash collisions can only add false positives, which the exact count removes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_strings,
    split_batches,
)
from tilltrip.llm.misra_gries import MisraGriesSummary, merge_summaries
from tilltrip.session import materialize
from tilltrip.tasks import splitmix64_hash

# N-grams never span a segment delimiter. Word separators only split words within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_SEPARATORS))
_SLICE_BYTES = 4 << 20
# Target amount of input text per hash partition, which bounds the size of its summary.
_TEXT_BYTES_PER_PARTITION = 128 << 20
# Candidates are broadcast as a bitmap of at most 64 MB. A denser bitmap has more false positives,
# so more n-grams are counted in the second pass.
_BITS_PER_CANDIDATE = 32
_MAX_BITMAP_LONGS = 1 << 23
# An n-gram's key is its partition ID followed by this many bits of its hash.
_KEY_BITS = 32
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARTITIONED_SUMMARY_SCHEMA = pa.schema(
    {"part": pa.int64(), "mass": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
)


def find_frequent_ngrams(texts: DataFrame, max_n: int, min_count: int) -> DataFrame:
    """Materialize the n-grams of up to ``max_n`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. The result has ``lang``, ``phrase``,
    ``words`` (the n-gram length) and ``count``. ASCII letters are lowercased, and overlapping
    occurrences are all counted. The empty phrase holds the total word count of its language.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    search = NgramSearch(
        max_n,
        min_count,
        max(shuffle_partitions, total_bytes // _TEXT_BYTES_PER_PARTITION + 1),
    )
    bitmap = spark.sparkContext.broadcast(
        _build_bitmap(materialize(search.survivors(texts)))
    )

    partial_counts = texts.mapInArrow(
        partial(search.count_survivors, bitmap),
        "lang string, phrase string, words int, count long",
    )
    counts = partial_counts.groupBy("lang", "phrase", "words").agg(
        F.sum("count").alias("count")
    )
    frequent_ngrams = materialize(counts.filter(F.col("count") >= min_count))
    bitmap.destroy()
    return frequent_ngrams


@dataclass(frozen=True)
class NgramSearch:
    """Two-pass search for n-grams of up to ``longest`` words, using ``parts`` hash partitions."""

    longest: int
    min_count: int
    parts: int

    def survivors(self, texts: DataFrame) -> DataFrame:
        """Return the ``key`` of each candidate n-gram that its partition's summary retains."""
        counters = texts.mapInArrow(
            self._deal, "part long, mass long, keys binary, counts binary"
        )
        partitioned = counters.repartitionById(self.parts, F.col("part").cast("int"))
        sorted_counters = partitioned.sortWithinPartitions(
            "part", F.col("mass").isNull()
        )
        return sorted_counters.mapInArrow(self._summarize, "key long")

    def count_survivors(
        self, bitmap: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute exact counts for n-grams that are in the bitmap along with all sub-n-grams."""
        for tokens in map(
            _TokenizedTexts.of, split_batches(batches, max_bytes=_SLICE_BYTES)
        ):
            starts = np.arange(len(tokens.ids))
            ngram_ids = tokens.languages
            hashes = tokens.seeds
            for length in range(self.longest + 1):
                if length:
                    hashes = tokens.extended(hashes, starts + length - 1)
                    is_candidate = _bitmap_contains(bitmap.value, self._keys(hashes))
                    starts = starts[is_candidate]
                    hashes = hashes[is_candidate]
                    ngram_ids = (
                        ngram_ids[is_candidate] * len(tokens.vocabulary)
                        + tokens.ids[starts + length - 1]
                    )
                ngram_ids = (
                    pa.array(ngram_ids)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
                yield tokens.counted(starts, ngram_ids, length)
                if length:
                    next_is_candidate = np.diff(starts, append=0) == 1
                    can_extend = (
                        tokens.continues[starts + length - 1] & next_is_candidate
                    )
                    starts = starts[can_extend]
                    ngram_ids = ngram_ids[can_extend]
                    hashes = hashes[can_extend]

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        partition_ids = (hashes >> _KEY_BITS) * self.parts >> _KEY_BITS
        return (partition_ids << _KEY_BITS | hashes.astype(np.uint32)).view(np.int64)

    def _deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-partition counters for each batch, then each partition's mass in this task.

        Counts are capped at the threshold. Frequent keys stay frequent, but a very common word
        cannot inflate its partition's mass and therefore the capacity of the summary.
        """
        masses = np.zeros(self.parts, np.int64)
        for tokens in map(
            _TokenizedTexts.of, split_batches(batches, max_bytes=_SLICE_BYTES)
        ):
            keys = np.concatenate([*map(self._keys, tokens.ngram_hashes(self.longest))])
            keys, counts = np.unique(keys, return_counts=True)
            counts = np.minimum(counts, self.min_count)
            np.add.at(masses, keys >> _KEY_BITS, counts)
            partition_sizes = np.bincount(keys >> _KEY_BITS)
            partition_ids = np.flatnonzero(partition_sizes)
            packed = (
                to_binary_array(
                    values, values.itemsize * partition_sizes[partition_ids]
                )
                for values in (keys.astype(np.uint32), counts.astype(self._count_type))
            )
            yield pa.record_batch(
                [partition_ids, pa.nulls(len(partition_ids), pa.int64()), *packed],
                _PARTITIONED_SUMMARY_SCHEMA,
            )
        partition_ids = np.flatnonzero(masses)
        nulls = pa.nulls(len(partition_ids), pa.binary())
        yield pa.record_batch(
            [partition_ids, masses[partition_ids], nulls, nulls],
            _PARTITIONED_SUMMARY_SCHEMA,
        )

    def _summarize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deserialize_summary(row: dict) -> MisraGriesSummary:
            keys = np.frombuffer(row["keys"], np.uint32)
            return MisraGriesSummary(
                keys, np.frombuffer(row["counts"], self._count_type)
            )

        rows = (row for batch in batches for row in batch.to_pylist())
        for partition_id, partition_rows in groupby(rows, itemgetter("part")):
            groups = map(
                itemgetter(1), groupby(partition_rows, lambda row: row["mass"] is None)
            )
            capacity = sum(row["mass"] for row in next(groups)) // self.min_count + 1
            summary = merge_summaries(map(deserialize_summary, next(groups)), capacity)
            keys = summary.keys_that_may_reach(self.min_count).astype(np.int64)
            yield pa.record_batch({"key": partition_id << _KEY_BITS | keys})


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of texts flattened into one token sequence, stored as ``ids`` into ``vocabulary``.

    Each token has a hash, a language index, a language-specific hash seed, and a ``continues``
    flag that is true when the next token belongs to the same segment.
    """

    vocabulary: pa.Array
    language_names: pa.Array
    ids: np.ndarray
    hashes: np.ndarray
    languages: np.ndarray
    seeds: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TokenizedTexts:
        lowercased = pc.ascii_lower(batch["text"]).cast(pa.string())
        # Append a period to each text so that n-grams cannot span two texts.
        text_bytes, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(lowercased, "", ".")
        )
        is_word_byte = _IS_WORD_BYTE[text_bytes]
        separator_positions = np.flatnonzero(~is_word_byte)
        lengths = np.diff(separator_positions, prepend=-1) - 1
        ends_segment = _IS_SEGMENT_DELIMITER[text_bytes[separator_positions]]
        word_end_indices = np.flatnonzero(lengths)
        segment_ids = (ends_segment.cumsum() - ends_segment)[word_end_indices]

        words = to_binary_array(
            text_bytes[is_word_byte], lengths[word_end_indices]
        ).dictionary_encode()
        encoded_langs = batch["lang"].cast(pa.string()).dictionary_encode()
        words_per_text = np.diff(
            np.searchsorted(separator_positions[word_end_indices], offsets)
        )
        ids = words.indices.to_numpy()
        languages = encoded_langs.indices.to_numpy().repeat(words_per_text)
        return cls(
            vocabulary=words.dictionary.view(pa.string()),
            language_names=encoded_langs.dictionary,
            ids=ids,
            hashes=hash_strings(words.dictionary)[ids],
            languages=languages,
            seeds=hash_strings(encoded_langs.dictionary)[languages],
            continues=np.diff(segment_ids, append=-1) == 0,
        )

    def extended(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the rolling n-gram hashes after appending the tokens at ``positions``."""
        return splitmix64_hash(
            hashes * _ROLLING_HASH_MULTIPLIER + self.hashes[positions]
        )

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield an array of n-gram hashes for each length from 1 to ``max_n``."""
        positions = np.arange(len(self.ids))
        hashes = self.seeds
        for _ in range(max_n):
            hashes = self.extended(hashes, positions)
            yield hashes
            can_extend = self.continues[positions]
            positions = positions[can_extend] + 1
            hashes = hashes[can_extend]

    def counted(
        self, starts: np.ndarray, ngram_ids: np.ndarray, length: int
    ) -> pa.RecordBatch:
        """Count the n-grams at ``starts`` by ``ngram_ids`` and reconstruct their text."""
        counts = np.bincount(ngram_ids)
        example_starts = np.empty(len(counts), np.int64)
        example_starts[ngram_ids] = starts
        words = [
            self.vocabulary.take(self.ids[example_starts + offset])
            for offset in range(length)
        ]
        return pa.record_batch(
            {
                "lang": self.language_names.take(self.languages[example_starts]),
                "phrase": pc.binary_join_element_wise(
                    *words or [pa.repeat("", len(counts))], " "
                ),
                "words": np.full(len(counts), length, np.int32),
                "count": counts,
            }
        )


def _build_bitmap(candidates: DataFrame) -> np.ndarray:
    """Build an int64 bitmap with a bit set per ``key``, without collecting keys to the driver."""
    num_longs = min(
        candidates.count() * _BITS_PER_CANDIDATE // 64 + 1, _MAX_BITMAP_LONGS
    )
    nonzero_longs = candidates.groupBy(
        F.expr(f"int(key DIV 64 % {num_longs}) AS place")
    ).agg(F.expr("bit_or(shiftleft(1L, int(key % 64))) AS bits"))
    collected = nonzero_longs.toArrow()
    bitmap = np.zeros(num_longs, np.int64)
    bitmap[collected["place"].to_numpy()] = collected["bits"].to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63) & 1).astype(bool)
