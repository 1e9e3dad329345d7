"""Sparse features for quality scoring: structural statistics, hashed words and metadata."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilltrip.llm.batches import hash_strings, split_words
from tilltrip.tasks import lengths_to_offsets, concat_ranges, explode_lists

# Each pattern defines one statistic: the fraction of a text's words that match it.
WORD_SHAPE_PATTERNS = (
    r"^\pL+[.,;:!?]?$",
    r"^[^\pL\pN]+$",
    r"[^\pL\pM\pN.,;:'\-]",
    r"[^\pL\pM\pN]{2}",
    r"\pN",
    r"^\p{Lu}",
    r"\p{Lu}{2}",
    r"[.!?]$",
    r",$",
)
# Columns below this index are reserved for statistics; words and metadata are hashed into the rest.
NUM_STATISTIC_COLUMNS = 32


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix that stores row lengths instead of offsets."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the submatrix with the given rows."""
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.columns[entry_indices],
            self.values[entry_indices],
        )


def featurize(texts: pa.Array, tags: pa.Array, num_features: int) -> SparseRows:
    """Encode full texts and their metadata ``tags`` as a matrix with ``num_features`` columns."""
    texts = texts.fill_null("")
    rows, words = split_words(texts)
    vocab_size = max(len(words.dictionary), 1)
    row_word_keys, counts = np.unique(
        rows * vocab_size + words.indices.to_numpy(), return_counts=True
    )
    word_rows, word_ids = np.divmod(row_word_keys, vocab_size)
    n_words = np.bincount(rows, minlength=len(texts))
    term_frequencies = counts / n_words[word_rows]

    def mean_over_words(word_values: pa.Array) -> np.ndarray:
        values = word_values.to_numpy(zero_copy_only=False)[word_ids]
        return np.bincount(word_rows, term_frequencies * values, len(texts))

    def hash_to_columns(strings: pa.Array) -> np.ndarray:
        return NUM_STATISTIC_COLUMNS + (
            hash_strings(strings) % (num_features - NUM_STATISTIC_COLUMNS)
        ).astype(int)

    shape_matches = (
        pc.match_substring_regex(words.dictionary, pattern)
        for pattern in WORD_SHAPE_PATTERNS
    )
    n_distinct = np.bincount(word_rows, minlength=len(texts))
    statistics = np.column_stack(
        [
            *map(mean_over_words, shape_matches),
            np.log1p(mean_over_words(pc.utf8_length(words.dictionary))) / 2,
            n_words == 0,
            np.log1p(n_words) / 8,
            1 / np.sqrt(n_words + 1),
            1 - np.log(n_distinct + 2) / np.log(n_words + 2),
            np.sqrt(np.bincount(word_rows, term_frequencies**2, len(texts))),
            *_line_statistics(texts, n_words),
        ]
    )
    statistic_rows, statistic_columns = np.indices(statistics.shape).reshape(2, -1)
    tag_rows, tag_names = explode_lists(tags)

    row_indices = np.concatenate([statistic_rows, word_rows, tag_rows])
    word_columns = hash_to_columns(pc.utf8_lower(words.dictionary))[word_ids]
    columns = np.concatenate(
        [statistic_columns, word_columns, hash_to_columns(tag_names)]
    )
    # The square root gives the word features unit L2 norm, regardless of text length.
    values = np.concatenate(
        [statistics.ravel(), np.sqrt(term_frequencies), np.ones(len(tag_rows))]
    )
    order = np.argsort(row_indices, kind="stable")
    lengths = np.bincount(row_indices, minlength=len(texts))
    return SparseRows(
        lengths, columns[order].astype(np.int32), values[order].astype(np.float32)
    )


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Return each text's duplicate line fraction and its ratio of lines to lines plus words."""
    rows, lines = explode_lists(pc.split_pattern(texts, "\n"))
    row_line_keys = np.unique(
        rows * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    n_lines = np.bincount(rows)
    return [
        1 - np.bincount(row_line_keys // len(lines)) / n_lines,
        n_lines / (n_lines + n_words),
    ]
