"""Line normalisation and fingerprinting with several independent SimHashes of character n-grams.

Short n-grams are robust to edits, but long lines share most of them by chance. Lines are therefore
bucketed by length into a few scales, with longer n-grams for longer lines. A line near the upper
bound of its scale is also fingerprinted in the next one, so that it can match longer lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.columns import optimization_barrier
from tilltrip.llm.simhash import with_simhashes

# The key columns of a normalised line, and its fingerprint columns.
LINE_KEY_COLUMNS = ("length", "hash", "check")
FINGERPRINT_COLUMNS = ("print_0", "print_1", "print_2")

# Maximum line length of each scale; the last scale is unbounded.
_SCALE_UPPER_BOUNDS = (100, 2_000)
# Short lines use all trigrams. Longer lines use each word's first and last n-gram, plus any that
# start after the first one ends, so an insertion or deletion does not shift the other n-grams.
_WORD_NGRAM_PATTERN = (
    r"(?=([^ ]{{1,{n}}}))(?:[^ ]{{1,{n}}} |(?<= )[^ ]{{1,{n}}}(?=[^ ]{{{n}}})|.)"
)
_NGRAM_PATTERNS = (
    r"(?=(...)).",
    _WORD_NGRAM_PATTERN.format(n=5),
    _WORD_NGRAM_PATTERN.format(n=7),
)
# Matches any word separator other than a single space. Listing a-z first speeds up matching.
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}](?:[^a-z\p{L}\p{M}\p{N}]+|(?<! ))"


def normalize_line(line: Column) -> Column:
    """Lower-case a line and keep its runs of letters, marks and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), _SEPARATOR_PATTERN, " "))


def line_id(prefix: str = "") -> Column:
    """Combine :data:`LINE_KEY_COLUMNS` into a single ``line`` struct."""
    return F.struct(
        *(F.col(prefix + name).alias(name) for name in LINE_KEY_COLUMNS)
    ).alias("line")


def fingerprint_lines(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``row``, ``line_no``, key, ``scale`` and fingerprints of each line with a word."""
    lines = texts.select(
        "row.*", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.withColumn(
        "text", optimization_barrier(normalize_line(F.col("text")))
    )
    length = F.col("length")
    scales = F.sequence(_scale(length, 1), _scale(length + 1, min_similarity))
    lines_by_scale = lines.withColumns(
        {
            "length": F.length("text"),
            "hash": F.xxhash64("text"),
            "check": F.hash("text"),
        }
    ).withColumn("scale", F.explode(scales))

    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    ngrams = (
        F.when(F.col("scale") == scale, F.regexp_extract_all(padded, F.lit(pattern)))
        for scale, pattern in enumerate(_NGRAM_PATTERNS)
    )
    # Deduplicate the n-grams, or frequent ones would give all long lines the same fingerprints.
    with_ngrams = lines_by_scale.withColumn(
        "ngrams", optimization_barrier(F.array_distinct(F.coalesce(*ngrams)))
    )
    fingerprinted = with_simhashes(
        with_ngrams.drop("text"), "ngrams", FINGERPRINT_COLUMNS
    )
    return fingerprinted.select(
        F.struct("doc_id", "text_hash").alias("row"),
        "line_no",
        *LINE_KEY_COLUMNS,
        "scale",
        *FINGERPRINT_COLUMNS,
    )


def is_primary_scale() -> Column:
    """Check whether a :func:`fingerprint_lines` row is in the scale of its line's actual length."""
    return F.col("scale") == _scale(F.col("length"), 1)


def _scale(length: Column, length_ratio: float) -> Column:
    """Return the scale of a line with ``length / length_ratio`` characters."""
    return sum(
        (length > upper_bound * length_ratio).cast("int")
        for upper_bound in _SCALE_UPPER_BOUNDS
    )
