"""SimHash similarity self-join on lines, using pigeonhole blocking and only built-in functions.

Following Manku, Jain and Das Sarma (2007), each fingerprint is split into blocks, and combinations
of blocks form blocking keys. Two fingerprints within the Hamming radius always share a key, as do
many more distant ones. Lines that share any key of any fingerprint are compared, and become a
candidate pair if the total distance over all their fingerprints is small enough.

Each key also includes a length band. Band boundaries are offset per fingerprint, so two lines with
compatible lengths fall into different bands for at most one fingerprint.

Lines that contain a common passage can all have close fingerprints without being duplicates. Their
pair count is quadratic, so pairs are verified inside the join and only lines and edges are
materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.llm.edit_search import max_edit_distance
from tilltrip.llm.line_prints import LINE_KEY_COLUMNS, FINGERPRINT_COLUMNS, line_id
from tilltrip.llm.simhash import (
    FINGERPRINT_BITS,
    bit_mask,
    block_bit_ranges,
    hamming_distance,
)
from tilltrip.session import broadcast_if_small, materialize, release_unused

# Comparing fingerprints is far cheaper than shuffling them, so allow about this many lines (across
# all lengths) to collide on a key by chance.
_LINES_PER_KEY = 512
# Fraction of differing bits at which block layouts are compared.
_TYPICAL_DISTANCE = 1 / 8
_HUB_MASKS = 5
_LINES_PER_SAMPLED_HUB = 16
_SAMPLED_LINES_PER_BUCKET = 16
_TASKS_PER_CORE = 4
_BLOCKING_KEY_TYPE = "struct<rank: int, number: int, mask: long>"


def build_key_masks(radius: int, num_lines: int) -> list[int]:
    """Return the smallest set of blocking-key bit masks that are wide enough for ``num_lines``.

    Two fingerprints within ``radius`` always share a key. Larger inputs need wider keys, and get
    enough of them that more distant fingerprints collide at least as often as with single-block keys.
    """

    def collision_probability(num_blocks: int, blocks_per_key: int) -> float:
        p_match = (1 - _TYPICAL_DISTANCE) ** (FINGERPRINT_BITS / num_blocks)
        match_counts = range(blocks_per_key, num_blocks + 1)
        return sum(
            math.comb(num_blocks, n) * p_match**n * (1 - p_match) ** (num_blocks - n)
            for n in match_counts
        )

    min_key_bits = min(math.log2(num_lines / _LINES_PER_KEY + 1), FINGERPRINT_BITS / 2)
    layouts = (
        (num_blocks, blocks_per_key)
        for num_blocks in range(radius + 1, FINGERPRINT_BITS + 1)
        for blocks_per_key in range(1, num_blocks - radius + 1)
        if FINGERPRINT_BITS * blocks_per_key / num_blocks >= min_key_bits
        and collision_probability(num_blocks, blocks_per_key)
        >= collision_probability(radius + 1, 1)
    )
    num_blocks, blocks_per_key = min(layouts, key=lambda layout: math.comb(*layout))
    return [
        bit_mask(chain(*key))
        for key in combinations(block_bit_ranges(num_blocks), blocks_per_key)
    ]


@dataclass(frozen=True)
class BlockJoin:
    """Blocked self-join that finds candidate pairs among distinct fingerprinted lines.

    A pair has a ``node``, a smaller ``parent`` and a ``distance``, which is the Hamming distance
    summed over all fingerprints. Each pass shuffles every line with ``keys_per_pass`` keys, which
    bounds the join's disk usage.
    """

    masks: list[int]
    max_distance: int
    min_similarity: float
    tile_lines: int
    keys_per_pass: int = 3

    def hub_pairs(self, lines_df: DataFrame) -> DataFrame:
        """Return a few pairs per line to cheaply connect most of each large near-duplicate cluster.

        When sampled lines share a composite key over two fingerprints, one of them becomes the hub,
        and all lines with that key are compared only with the hub.
        """
        masks = self.masks[:: math.ceil(len(self.masks) / _HUB_MASKS)]
        keys = (
            F.xxhash64(
                F.lit(n),
                F.lit(mask),
                "scale",
                *(F.col(c).bitwiseAND(mask) for c in column_pair),
            )
            for n, column_pair in enumerate(combinations(FINGERPRINT_COLUMNS, 2))
            for mask in masks
        )
        keyed_df = lines_df.select(
            *LINE_KEY_COLUMNS,
            *FINGERPRINT_COLUMNS,
            F.explode(F.array(*keys)).alias("key"),
        )
        sampled_df = keyed_df.filter(F.pmod("hash", F.lit(_LINES_PER_SAMPLED_HUB)) == 0)
        hub_aggs = (
            F.min_by(name, "hash").alias(name)
            for name in (*LINE_KEY_COLUMNS, *FINGERPRINT_COLUMNS)
        )
        hubs_df = (
            sampled_df.groupBy("key")
            .agg(*hub_aggs, F.count("*").alias("lines"))
            .filter("lines > 1")
        )
        joined_df = keyed_df.alias("a").join(
            broadcast_if_small(hubs_df).alias("b"), "key"
        )
        return _select_pairs(joined_df.filter(self._is_close())).distinct()

    def pairs(self, lines_df: DataFrame) -> DataFrame:
        """Return all pairs of materialized lines, except within the same non-null ``component``."""

        def find_pairs(keyed_df: DataFrame) -> DataFrame:
            return _select_pairs(
                _self_join_buckets(
                    _assign_buckets(keyed_df),
                    self._is_first_meeting() & _is_ordered_pair(),
                )
            )

        return self._in_passes(lines_df, find_pairs).distinct()

    def paired_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return the IDs of lines in :meth:`pairs`, using a semi join to stop at the first match."""

        def find_paired_lines(keyed_df: DataFrame) -> DataFrame:
            return (
                _self_join_buckets(_assign_buckets(keyed_df), self._is_pair(), "semi")
                .select(*LINE_KEY_COLUMNS)
                .distinct()
            )

        return self._in_passes(lines_df, find_paired_lines).distinct()

    def neighbour_pairs(self, lines_df: DataFrame) -> DataFrame:
        """Select at most one of the :meth:`pairs` per line, to connect small clusters cheaply.

        Lines are sorted by length within each key, and each line keeps its closest adjacent match.
        """
        salt = F.pmod(
            F.xxhash64("hash", "key"), F.col("other_hands") + F.col("main_hands")
        )
        window = Window.partitionBy("key", salt).orderBy(*LINE_KEY_COLUMNS)
        line_struct = F.struct(*LINE_KEY_COLUMNS, *FINGERPRINT_COLUMNS, "component")

        def keep_closest_pair(candidates_df: DataFrame) -> DataFrame:
            return candidates_df.groupBy("line").agg(F.min("pair").alias("pair"))

        def find_neighbour_pairs(keyed_df: DataFrame) -> DataFrame:
            adjacent_df = keyed_df.select(
                line_struct.alias("a"), F.lag(line_struct).over(window).alias("b")
            )
            endpoints = F.explode(F.array("node", "parent")).alias("line")
            pair = F.struct("distance", "node", "parent").alias("pair")
            return keep_closest_pair(
                _select_pairs(adjacent_df.filter(self._is_pair())).select(
                    endpoints, pair
                )
            )

        return (
            keep_closest_pair(self._in_passes(lines_df, find_neighbour_pairs))
            .select("pair.*")
            .distinct()
        )

    def links(
        self,
        lines_df: DataFrame,
        texts_df: DataFrame,
        is_similar: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return ``node``/``parent`` edges between groups linked by :meth:`pairs` with similar text.

        ``texts_df`` holds the ``text`` and ``group`` of each ``line``. A text is shuffled only to
        buckets where its line has a candidate, and once per bucket regardless of the candidate count.
        """
        spark = lines_df.sparkSession
        # Set the partition count explicitly: AQE would coalesce by byte size, a poor proxy for the
        # comparison cost.
        num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        is_candidate = self._is_first_meeting()
        group_cols = ("a.group", "b.group")
        is_match = F.when(
            is_candidate & _is_ordered_pair(),
            is_similar(F.col("a.text"), F.col("b.text")),
        )

        def find_edges(keyed_df: DataFrame) -> DataFrame:
            candidates_df = _self_join_buckets(
                _assign_buckets(keyed_df), is_candidate, "semi"
            )
            with_text_df = candidates_df.join(
                texts_df.select("line.*", "text", "group"), [*LINE_KEY_COLUMNS]
            )
            matches_df = _self_join_buckets(
                with_text_df.repartition(num_partitions, "tile"), is_match
            )
            return matches_df.select(
                F.greatest(*group_cols), F.least(*group_cols)
            ).distinct()

        return self._in_passes(lines_df, find_edges).toDF("node", "parent")

    @property
    def _keys(self) -> list[dict[str, int]]:
        """All combinations of fingerprint index (``number``) and ``mask``, ordered by ``rank``."""
        keys = enumerate(product(range(len(FINGERPRINT_COLUMNS)), self.masks))
        return [
            {"rank": rank, "number": index, "mask": mask}
            for rank, (index, mask) in keys
        ]

    def _in_passes(
        self, lines_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a few keys per pass and union the materialized results."""
        keys, results = self._keys, []
        skewed_keys_df = broadcast_if_small(
            self._crowded_keys(self._keyed(lines_df, keys))
        )
        for start in range(0, len(keys), self.keys_per_pass):
            keyed_df = self._keyed(lines_df, keys[start : start + self.keys_per_pass])
            results.append(
                materialize(transform(keyed_df.join(skewed_keys_df, "key", "left")))
            )
            release_unused(lines_df.sparkSession)
        return reduce(DataFrame.union, results)

    def _keyed(self, lines_df: DataFrame, keys: list[dict[str, int]]) -> DataFrame:
        """Explode each line into one row per entry of ``keys`` and compute its blocking ``key``."""
        exploded_df = lines_df.select(
            "*", F.inline(literal_array(keys, _BLOCKING_KEY_TYPE))
        )
        fingerprint_index = F.col("number")
        band = self._band(fingerprint_index)
        masked_bits = _select_fingerprint(fingerprint_index).bitwiseAND(F.col("mask"))
        key = F.xxhash64(fingerprint_index, "mask", "scale", band, masked_bits)
        return exploded_df.select(
            *LINE_KEY_COLUMNS,
            *FINGERPRINT_COLUMNS,
            "component",
            "rank",
            key.alias("key"),
        )

    def _band(self, fingerprint_index: Column, prefix: str = "") -> Column:
        """Return the line's length band for the given fingerprint."""
        width = len(FINGERPRINT_COLUMNS) * math.log(1.001 / self.min_similarity)
        return F.floor(
            F.log(prefix + "length") / width
            + fingerprint_index / len(FINGERPRINT_COLUMNS)
        )

    def _crowded_keys(self, keyed_df: DataFrame) -> DataFrame:
        """Find skewed keys, with more than ``tile_lines`` lines, and their salt counts.

        ``main_hands`` is the number of salts for the key's largest component (``main``), and
        ``other_hands`` the number for its remaining lines. Sizes are estimated from a sample, which
        affects only performance.
        """
        sample_interval = math.ceil(self.tile_lines / _SAMPLED_LINES_PER_BUCKET)
        grouped_sample = keyed_df.filter(
            F.pmod("hash", F.lit(sample_interval)) == 0
        ).groupBy("key", "component")
        sizes_df = grouped_sample.agg(
            (F.count("*") * sample_interval / self.tile_lines).alias("hands")
        )
        component_salts = F.when(
            F.col("component").isNotNull(), F.col("hands")
        ).otherwise(0)
        key_stats_df = sizes_df.groupBy("key").agg(
            F.max_by("component", component_salts).alias("main"),
            F.ceil(F.max(component_salts)).alias("main_hands"),
            F.floor(F.sum("hands") - F.max(component_salts) + 1).alias("other_hands"),
            F.sum("hands").alias("hands"),
        )
        return key_stats_df.filter("hands > 1").drop("hands")

    def _is_close(self) -> Column:
        """Check that ``a`` and ``b`` are distinct lines within the Hamming and length thresholds."""
        max_edits = max_edit_distance(
            F.greatest("a.length", "b.length"), self.min_similarity
        )
        lengths_compatible = F.abs(F.col("a.length") - F.col("b.length")) <= max_edits
        return (
            (_total_hamming_distance() <= self.max_distance)
            & lengths_compatible
            & (line_id("a.") != line_id("b."))
        )

    def _is_pair(self) -> Column:
        return self._is_close() & ~(
            F.col("a.component") == F.col("b.component")
        ).eqNullSafe(True)

    def _is_first_meeting(self) -> Column:
        """Check that ``a`` and ``b`` are a pair and share no key ranked before their bucket's key."""
        # The ranks are equal, but referencing the same columns on both sides lets Spark reuse one
        # shuffle for both.
        rank = F.least("a.rank", "b.rank")

        def is_earlier_shared_key(key: Column) -> Column:
            fingerprint_index = key["number"]
            differing_bits = _select_fingerprint(fingerprint_index, "a.").bitwiseXOR(
                _select_fingerprint(fingerprint_index, "b.")
            )
            return (
                (key["rank"] < rank)
                & (differing_bits.bitwiseAND(key["mask"]) == 0)
                & (
                    self._band(fingerprint_index, "a.")
                    == self._band(fingerprint_index, "b.")
                )
            )

        is_first_shared_key = ~F.exists(
            literal_array(self._keys, _BLOCKING_KEY_TYPE), is_earlier_shared_key
        )
        return (
            (F.col("a.side") + F.col("b.side") == 0)
            & self._is_pair()
            & is_first_shared_key
        )


def _assign_buckets(keyed_df: DataFrame) -> DataFrame:
    """Assign lines to join buckets (``tile``) by key, salting skewed keys.

    A skewed key gets one bucket per pair of salts (``hand`` and ``partner``). Salts of the key's
    ``main`` component are paired only with the other salts, so the cost of a near-duplicate cluster
    is linear in its size rather than quadratic. A bucket's two salts have opposite signs in
    ``side``, which is zero when a salt is paired with itself.
    """
    is_main = F.col("component") == F.col("main")
    num_other_salts = F.col("other_hands")
    salt_hash = F.xxhash64("hash", "key")
    num_salts = num_other_salts + F.col("main_hands")
    main_salt = num_other_salts + F.pmod(salt_hash, "main_hands")
    salt = F.when(is_main, main_salt).otherwise(F.pmod(salt_hash, num_other_salts))
    partner_salts = F.sequence(
        F.lit(0), F.when(is_main, num_other_salts).otherwise(num_salts) - 1
    )
    salted_df = keyed_df.withColumn("hand", salt).withColumn(
        "partner", F.explode_outer(partner_salts)
    )
    bucket = F.xxhash64(
        "key", F.least("hand", "partner"), F.greatest("hand", "partner")
    )
    side = F.coalesce(F.signum(F.col("hand") - F.col("partner")), F.lit(0)).cast("byte")
    return salted_df.select(
        *LINE_KEY_COLUMNS,
        *FINGERPRINT_COLUMNS,
        "component",
        "rank",
        bucket.alias("tile"),
        side.alias("side"),
    )


def _self_join_buckets(
    bucketed_df: DataFrame, condition: Column, how: str = "inner"
) -> DataFrame:
    """Self-join the lines within each bucket, aliasing the two sides as ``a`` and ``b``."""
    is_same_bucket = F.col("a.tile") == F.col("b.tile")
    return bucketed_df.alias("a").join(
        bucketed_df.alias("b").hint("merge"), is_same_bucket & condition, how
    )


def _select_pairs(joined_df: DataFrame) -> DataFrame:
    endpoints = (line_id("a."), line_id("b."))
    pairs_df = joined_df.select(
        F.greatest(*endpoints), F.least(*endpoints), _total_hamming_distance()
    )
    return pairs_df.toDF("node", "parent", "distance")


def _is_ordered_pair() -> Column:
    return line_id("a.") > line_id("b.")


def _total_hamming_distance() -> Column:
    return sum(
        hamming_distance(F.col(f"a.{name}"), F.col(f"b.{name}"))
        for name in FINGERPRINT_COLUMNS
    )


def _select_fingerprint(index: Column, prefix: str = "") -> Column:
    return F.coalesce(
        *(
            F.when(index == n, F.col(prefix + name))
            for n, name in enumerate(FINGERPRINT_COLUMNS)
        )
    )
