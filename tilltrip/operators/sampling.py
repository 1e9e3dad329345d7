"""Exact-size sampling using a hash threshold instead of a sort.

Sorting by hash and applying a limit would send the top rows of every partition to a single task.
Instead, the threshold is found from histogram counts and applied as a filter, so the rows
themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.session import materialize

# Number of leading bits resolved per pass. Each pass collects one count per bit pattern.
_BITS_PER_PASS = 12


def kth_smallest(df: DataFrame, value: Column, k: int) -> int | None:
    """Return the ``k``-th smallest non-null integer ``value``, or ``None`` if there are too few.

    ``k`` is one-based. Uses radix selection: each pass buckets the remaining values by their
    leading bits and narrows the search to the bucket containing the result. A 64-bit value takes
    at most six passes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    values = df.select(value.cast("long").alias("value"))
    low, high = -(2**63), 2**63 - 1
    while True:
        shift = max((high - low).bit_length() - _BITS_PER_PASS, 0)
        buckets = (
            values.filter(F.col("value").between(low, high))
            .groupBy(F.shiftright("value", shift))
            .agg(F.count("*"), F.min("value"), F.max("value"))
        )
        for _, bucket_size, low, high in sorted(buckets.collect()):
            if k <= bucket_size:
                break
            k -= bucket_size
        else:
            return None
        if k == 1 or low == high:
            return low
        if k == bucket_size:
            return high


def sample_keys(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Materialize the ``size`` rows with the lowest seeded hashes of the unique ``key``.

    All rows are returned if there are fewer than ``size``. The sample depends only on the keys, not
    on row order or partitioning, and contains every smaller sample with the same seed. Integer keys
    have no hash collisions. For other key types, all rows tied at the threshold are kept.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    threshold = kth_smallest(df, key_hash, size)
    return materialize(df if threshold is None else df.filter(key_hash <= threshold))
