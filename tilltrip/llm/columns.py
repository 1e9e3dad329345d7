"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(documents: DataFrame) -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique."""
    text_hash = F.xxhash64(documents["text"])
    return F.struct(documents["doc_id"].alias("doc_id"), text_hash.alias("text_hash"))


def hash128(value: Column) -> Column:
    """Return a 128-bit hash to use as a grouping key, to avoid shuffling the full value."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it."""
    return F.explode(F.array(value))


def is_finite_vector(vector: Column) -> Column:
    """Check that no element is null, infinite or NaN. Returns null for a null vector."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
