"""SimHash fingerprints (Charikar, 2002) and their pigeonhole blocks, as built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Maximum number of features that an 8-bit counter lane can count.
MAX_FEATURES = 253


def hash_words(words: Column) -> Column:
    """Return the 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def simhash(hashes_col: str) -> Column:
    """Return the bits set in more than half of the 64-bit values in the array ``hashes_col``.

    Multiple bit counters are packed into one long, in lanes just wide enough for the array length.
    """
    cases = (
        f"WHEN size({hashes_col}) <= {2**lane_bits - 3} THEN {_majority_bits_sql(hashes_col, lane_bits)}"
        for lane_bits in (4, 8, 16)
    )
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {_majority_bits_sql(hashes_col, 32)} END"
    )


def with_simhashes(
    df: DataFrame, features_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace the array ``features_col`` with an independent :func:`simhash` per output column.

    The first fingerprint uses the feature hashes, and each later one rehashes the previous hashes.
    Arrays longer than :data:`MAX_FEATURES` are bottom-k sampled with a separate hash, which
    preserves the overlap ratio of similar arrays. Rows without features are dropped, and all other
    columns must be numeric.

    Lanes are summed with an aggregation because Spark generates code for aggregations but
    interprets higher-order function lambdas.
    """
    keyed = F.transform(features_col, lambda x: F.struct(F.hash(x), x.alias("feature")))
    bottom_k = F.slice(F.sort_array(keyed), 1, MAX_FEATURES)["feature"]
    sampled = F.when(F.size(features_col) > MAX_FEATURES, bottom_k).otherwise(
        F.col(features_col)
    )
    with_ids = df.withColumns(
        {"number": F.monotonically_increasing_id(), features_col: sampled}
    )
    exploded = with_ids.select(
        "*", F.posexplode(features_col).alias("place", "feature")
    )

    # Subtract one from the highest lane for every second feature so the sums cannot overflow.
    counters = _PackedBitCounters(8)
    top_lane_unit = 1 << (FINGERPRINT_BITS - 8)
    fingerprints = []
    exploded = exploded.withColumn("toll", F.expr(f"(place & 1) * {top_lane_unit}L"))
    for name, source_col in zip(output_cols, ["feature", *output_cols]):
        exploded = exploded.withColumn(name, F.xxhash64(source_col))
        totals = (f"start + {name}_{shift}" for shift in range(counters.bits))
        fingerprints.append(f"{counters.majorities(totals)} AS {name}")
    sum_exprs = (
        F.expr(f"sum({counters.addend(shift, name)} - toll) AS {name}_{shift}")
        for name in output_cols
        for shift in range(counters.bits)
    )
    other_cols = [name for name in df.columns if name != features_col]
    aggregated = exploded.groupBy("number").agg(
        *(F.max(name).alias(name) for name in other_cols),
        F.count("*").alias("votes"),
        *sum_exprs,
    )
    initial_value = F.expr(
        f"{counters.start('votes')} + votes DIV 2 * {top_lane_unit}L"
    )
    return aggregated.withColumn("start", initial_value).selectExpr(
        *other_cols, *fingerprints
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def block_bit_ranges(num_blocks: int) -> list[range]:
    """Split a fingerprint's bit positions into ``num_blocks`` ranges of nearly equal width."""
    return [
        range(
            FINGERPRINT_BITS * n // num_blocks, FINGERPRINT_BITS * (n + 1) // num_blocks
        )
        for n in range(num_blocks)
    ]


def bit_mask(positions: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    mask = sum(1 << position for position in positions)
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


class _PackedBitCounters:
    """Builds SQL that packs several hash bit counters into one long, in lanes of ``bits`` bits.

    Each lane is initialised to its top bit minus the majority threshold, so the top bit is set once
    a majority is reached. The highest lane starts below zero instead, which avoids overflow and
    inverts its result.
    """

    def __init__(self, bits: int):
        self.bits = bits
        self._ones = f"{bit_mask(range(0, FINGERPRINT_BITS, bits))}L"

    def start(self, count_sql: str) -> str:
        lower_lane_msbs = bit_mask(
            range(self.bits - 1, FINGERPRINT_BITS - 1, self.bits)
        )
        return f"{lower_lane_msbs}L - ({count_sql} DIV 2 + 1) * {self._ones}"

    def addend(self, shift: int, hash_sql: str) -> str:
        return f"(shiftright({hash_sql}, {shift}) & {self._ones})"

    def majorities(self, totals: Iterable[str]) -> str:
        """Return SQL that assembles the fingerprint from the packed total for each shift."""
        majority_bits = (
            f"shiftleft(shiftrightunsigned({total}, {self.bits - 1}) & {self._ones}, {shift})"
            for shift, total in enumerate(totals)
        )
        return f"({' | '.join(majority_bits)}) ^ {bit_mask(range(FINGERPRINT_BITS - self.bits, FINGERPRINT_BITS))}L"


def _majority_bits_sql(hashes_col: str, lane_bits: int) -> str:
    counters = _PackedBitCounters(lane_bits)
    initial_value = counters.start(f"size({hashes_col})")
    return counters.majorities(
        f"aggregate({hashes_col}, {initial_value}, (total, h) -> total + {counters.addend(shift, 'h')})"
        for shift in range(lane_bits)
    )
