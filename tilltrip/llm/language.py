"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark sums the partial counts. The fixed-size
log-probability matrix is broadcast, so scoring needs no shuffle.

The posterior only ranks the trained languages against each other, and is close to 1 for any long
text. To detect out-of-distribution input, a text's mean n-gram surprisal is also compared with that
of the predicted language's training data. Unseen n-grams get the maximum surprisal.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.llm.batches import segment_sums, iter_text_slices
from tilltrip.llm.columns import optimization_barrier
from tilltrip.session import collect_at_most, materialize
from tilltrip.tasks import matrix_to_list_array

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# The broadcast matrix takes half a megabyte per language.
MAX_LANGUAGES = 512

# Tolerance for sampling noise in a text's mean surprisal, in standard errors.
_CHANCE_STANDARD_ERRORS = 3
_PREDICTION_SCHEMA = "lang string, score double, strangeness double"
_SLICE_BYTES = 1 << 17
# N-grams are counted in chunks of this many characters, regardless of text length.
_STRETCH_LENGTH = 1 << 18
_PADDING = " " * (MAX_NGRAM_LENGTH - 1)
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted languages, log-priors and bucket-by-language log-probabilities.

    ``surprises`` has one row per language: the surprisal (negative log-probability) of an unseen
    n-gram, then the mean and standard deviation of n-gram surprisal for new texts in that language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    surprises: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of ``examples``.

        Rows with no language or no letters are ignored; duplicate rows count each time.
        Empty input produces a model with no languages.
        """
        labeled = examples.select("text", "lang").dropna()
        collect_at_most(
            examples.select("lang").dropna().distinct(), MAX_LANGUAGES, "languages"
        )
        partial_counts = labeled.mapInArrow(
            _count_ngrams_by_language, "lang string, bucket long, count long"
        )
        totals = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        languages = sorted(
            row.lang for row in totals.filter(F.col("bucket") == NUM_BUCKETS).collect()
        )

        totals_table = totals.toArrow()
        counts = np.zeros((NUM_BUCKETS + 1, len(languages)))
        lang_indices = pc.index_in(
            totals_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[totals_table["bucket"].to_numpy(), lang_indices] = totals_table[
            "count"
        ].to_numpy()
        ngram_counts = counts[:NUM_BUCKETS]
        doc_counts = counts[NUM_BUCKETS]

        # N-grams unseen in every language keep a weight of 0, so they favour none of them.
        is_seen = ngram_counts.any(axis=1)
        smoothed = ngram_counts[is_seen] + smoothing
        matrix = np.zeros(ngram_counts.shape, np.float32)
        matrix[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
        broadcast_matrix = examples.sparkSession.sparkContext.broadcast(matrix)
        surprisal_stats = _leave_one_out_surprisals(ngram_counts[is_seen], smoothing)
        return cls(
            languages,
            np.log(doc_counts / doc_counts.sum()),
            broadcast_matrix,
            surprisal_stats,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet, one row per language. ``path`` must not already exist."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": matrix_to_list_array(self.log_probabilities.value.T),
            "surprises": matrix_to_list_array(self.surprises),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model, for example to classify a corpus that has no language labels."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        matrix = (
            pc.list_flatten(table["log_probabilities"])
            .to_numpy()
            .reshape(-1, NUM_BUCKETS)
        )
        broadcast_matrix = spark.sparkContext.broadcast(np.ascontiguousarray(matrix.T))
        surprisal_stats = pc.list_flatten(table["surprises"]).to_numpy().reshape(-1, 3)
        return cls(
            table["lang"].to_pylist(),
            table["log_prior"].to_numpy(),
            broadcast_matrix,
            surprisal_stats,
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang``, its posterior ``score``, and ``strangeness``.

        ``strangeness`` is an outlier score: the mean n-gram surprisal, in nats, above what sampling
        noise explains for a text of that length and language. Ties go to the first language. Null
        texts, texts with no letters, and all texts if the model is empty get ``und`` with both
        scores 0. Long texts are processed in bounded chunks, without truncation.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [self._identify(texts[row_slice]) for row_slice in slices]
            )

        return identify_language(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros((2, len(texts)))
        if self.languages:
            ngrams = _NgramCounts.of(texts)
            terms = (
                self.log_probabilities.value.take(ngrams.buckets, 0)
                * ngrams.counts[:, None]
            )
            log_likelihoods = segment_sums(terms, ngrams.row_lengths)
            # Every n-gram order covers the same characters, so divide to avoid overcounting them.
            logits = log_likelihoods / MAX_NGRAM_LENGTH + self.log_priors
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            predicted = logits.argmax(axis=1)

            num_ngrams = np.maximum(segment_sums(ngrams.counts, ngrams.row_lengths), 1)
            num_unseen = segment_sums(
                ngrams.counts * (terms[:, 0] == 0), ngrams.row_lengths
            )
            unseen_surprisal, mean, std = self.surprises[predicted].T
            surprisal = (
                num_unseen * unseen_surprisal
                - log_likelihoods[np.arange(len(texts)), predicted]
            ) / num_ngrams
            upper_bound = mean + _CHANCE_STANDARD_ERRORS * std * np.sqrt(
                MAX_NGRAM_LENGTH / num_ngrams
            )
            lang_indices = np.where(ngrams.has_letter, predicted, lang_indices)
            scores = ngrams.has_letter * np.array(
                [posterior, np.maximum(surprisal - upper_bound, 0)]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, *scores], ["lang", "score", "strangeness"]
        )


def filter_identified_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_strangeness: float = 2.0,
) -> DataFrame:
    """Keep the rows whose ``text`` is in a language the model was trained on.

    Drops texts that are null, have no letters, score below ``min_score``, or exceed
    ``max_strangeness`` (typically unknown languages or gibberish). An empty model cannot classify
    anything, so it only drops texts with no letters.
    """
    if not model.languages:
        return documents.filter(documents["text"].rlike(r"\p{L}"))
    prediction = optimization_barrier(model.predict(documents["text"])).alias("guess")
    scored = documents.select(F.struct("*").alias("document"), prediction)
    score = F.col("guess.score")
    is_inlier = F.col("guess.strangeness") <= max_strangeness
    return scored.filter((score > 0) & (score >= min_score) & is_inlier).select(
        "document.*"
    )


def _leave_one_out_surprisals(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Estimate surprisal statistics for new text, scoring each n-gram without its own occurrence."""
    totals = counts.sum(axis=0)
    smoothed_totals = totals + smoothing * len(counts)
    surprisals = np.log(smoothed_totals / (np.maximum(counts - 1, 0) + smoothing))
    mean = (counts * surprisals).sum(axis=0) / totals
    std = np.sqrt((counts * (surprisals - mean) ** 2).sum(axis=0) / totals)
    return np.column_stack([np.log(smoothed_totals / smoothing), mean, std])


@dataclass(frozen=True)
class _NgramCounts:
    """A sparse text-by-bucket count matrix in row-major order. A bucket may repeat within a row."""

    row_lengths: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramCounts:
        padded = [f" {(text or '').lower()}{_PADDING}" for text in texts.to_pylist()]
        end_offsets = np.cumsum([len(text) for text in padded])
        joined = "".join(padded) + _PADDING
        chunk_counts = [
            _count_chunk_ngrams(
                joined[start : start + _STRETCH_LENGTH + len(_PADDING)],
                end_offsets - start,
            )
            for start in range(0, end_offsets[-1], _STRETCH_LENGTH)
        ]
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        row_lengths = np.bincount(keys >> BUCKET_BITS, minlength=len(texts))
        return cls(row_lengths, keys & (NUM_BUCKETS - 1), counts, row_lengths > 0)


def _count_chunk_ngrams(
    chunk: str, end_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams containing a letter by (row, bucket), given each padded text's end offset."""
    code_points, is_letter = _normalize_code_points(chunk)
    size = len(chunk) - len(_PADDING)
    lengths = np.diff(end_offsets.clip(0, size), prepend=0)
    row_bits = np.repeat(
        np.arange(len(end_offsets), dtype=np.uint32) << BUCKET_BITS, lengths
    )
    # Skip n-grams that start in the trailing padding, as they would cross into the next text.
    is_valid_start = np.repeat(end_offsets, lengths) - np.arange(size) > len(_PADDING)

    keys, hashes, has_letter = [], np.uint32(0), False
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[shift : shift + size]) * _HASH_MULTIPLIER
        has_letter = has_letter | is_letter[shift : shift + size]
        keys.append(
            (row_bits | (hashes >> (32 - BUCKET_BITS)))[is_valid_start & has_letter]
        )
    return np.unique(np.concatenate(keys), return_counts=True)


def _normalize_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return code points, with all but letters and marks mapped to spaces, and a letter mask."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points]
    )
    normalized = np.zeros(unique_points[-1] + 1, np.uint32)
    is_letter = np.zeros(unique_points[-1] + 1, bool)
    normalized[unique_points] = np.where(
        (categories == "L") | (categories == "M"), unique_points, _SPACE
    )
    is_letter[unique_points] = categories == "L"
    return normalized.take(code_points), is_letter.take(code_points)


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language. Bucket ``NUM_BUCKETS`` holds the document count."""
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            ngrams = _NgramCounts.of(batch["text"][row_slice])
            languages = batch["lang"][row_slice].dictionary_encode()
            for lang_idx, language in enumerate(languages.dictionary.to_pylist()):
                text_mask = (
                    languages.indices.to_numpy() == lang_idx
                ) & ngrams.has_letter
                ngram_mask = np.repeat(text_mask, ngrams.row_lengths)
                np.add.at(
                    totals[language],
                    ngrams.buckets[ngram_mask],
                    ngrams.counts[ngram_mask],
                )
                totals[language][NUM_BUCKETS] += text_mask.sum()
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": counts[buckets]}
        )
