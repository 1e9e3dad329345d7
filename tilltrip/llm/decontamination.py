"""Finding benchmark items in documents, with built-in functions only.

A window of as many words as an item is slid over each text, one word at a time, and gets a SimHash.
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item of that size whose
fingerprint is within the radius, and the exact weighted Jaccard similarity of the shingles decides.

A window is skipped if too few of its shingles occur anywhere in the benchmark for it to pass that
last test. This loses no match, and spares fingerprinting every word of the corpus once per size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import array_sum, literal_array
from tilltrip.llm.columns import optimization_barrier, row_key
from tilltrip.llm.joins import broadcast_if_light
from tilltrip.llm.simhash import (
    bit_mask,
    block_bit_ranges,
    hamming_distance,
    hash_words,
    simhash,
)
from tilltrip.session import MAX_BROADCAST_ROWS, broadcast_if_small, materialize

# The scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\uFF66-\uFF9F"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
)
# Naming a to z first spares most characters the other tests.
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
# Sums of weights are rounded to this many places, so their order cannot decide a close case.
_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    Case and punctuation are ignored, and in scripts without spaces every character is a word.
    Shingles have ``width`` words, or all of a shorter item's, and count as often as they occur. One
    that several items share, such as a common instruction, weighs less. A window matches an item if
    their fingerprints differ in at most ``radius`` bits and their similarity reaches ``threshold``.
    A text that is shorter than an item is its own window. An item of fewer than ``min_words``, such
    as "Yes", turns up by chance, and so matches only a text that says nothing else.

    Null texts, and texts and items without words, match nothing. Items with the same words count
    once, under their smallest id. Repeated documents all get the same result. Without documents
    there are no rows, and without items all are clean. A very long text is searched whole, in time
    and memory that grow in proportion.
    """

    threshold: float = 0.75
    width: int = 5
    min_words: int = 3
    radius: int = 17
    blocks: int = 6

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Each ``doc_id``, whether it is ``contaminated``, its ``n_items``, and its best match.

        That match is given by ``item_id``, ``similarity`` and ``start_word``; ties go to the
        smaller item id and then to the earlier window.
        """
        rank = F.struct((-F.col("similarity")).alias("loss"), "item_id", "start_word")
        found = self.matches(documents, benchmark).groupBy("row")
        found = broadcast_if_small(
            found.agg(F.count("*").alias("n"), F.min(rank).alias("best"))
        )
        return (
            documents.select(row_key(documents).alias("row"))
            .join(found, "row", "left")
            .select(
                "row.doc_id",
                F.col("n").isNotNull().alias("contaminated"),
                F.coalesce("n", F.lit(0)).alias("n_items"),
                "best.item_id",
                (-F.col("best.loss")).alias("similarity"),
                "best.start_word",
            )
        )

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows of ``documents`` that match no item."""
        found = broadcast_if_small(
            self.matches(documents, benchmark).select("row").distinct()
        )
        return documents.join(found, row_key(documents) == found["row"], "anti")

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Each ``row`` and ``item_id`` with the best window's ``similarity`` and ``start_word``."""
        items = materialize(self._items(benchmark))
        weighted = materialize(self._weighted_shingles(items))
        candidates = self._candidates(self._windows(documents, items, weighted), items)

        by_weight = weighted.groupBy("item", "weight").agg(
            F.collect_list("shingle").alias("shingles"),
            F.flatten(
                F.collect_list(_repeat_occurrence_hashes("shingle", F.col("count")))
            ).alias("repeats"),
        )
        described = by_weight.groupBy("item").agg(
            F.collect_list(F.struct("weight", "shingles", "repeats")).alias("classes"),
            F.sum(F.size("shingles") + F.size("repeats")).alias("shingle_count"),
        )
        paired = candidates.join(
            broadcast_if_light(described, 8 * F.col("shingle_count")), "item"
        )
        return (
            self._with_similarity(paired)
            .filter(F.col("similarity") >= self.threshold)
            .groupBy("row", "item")
            .agg(
                F.max("similarity").alias("similarity"),
                F.min_by("start", F.struct(-F.col("similarity"), "start")).alias(
                    "start_word"
                ),
            )
            .select("row", "item.item_id", "similarity", "start_word")
        )

    def _with_similarity(self, paired: DataFrame) -> DataFrame:
        """Compare, within its row, each window with its item's ``classes`` of equal weight."""
        width = self._width()
        own = F.transform(
            _shingle_start_positions(width),
            lambda position: self._shingle(position, width),
        )
        paired = paired.withColumn("own", optimization_barrier(F.sort_array(own)))
        again = F.filter(
            "own", lambda shingle, number: shingle == F.get("own", number - 1)
        )
        paired = paired.withColumn("again", optimization_barrier(again))

        def repeats_of(shingle: Column) -> Column:
            count = F.size("again") - F.size(F.array_remove("again", shingle)) + 1
            return _repeat_occurrence_hashes(shingle, count)

        own_repeats = F.flatten(F.transform(F.array_distinct("again"), repeats_of))

        def overlap(kind: Column) -> Column:
            first = F.size(F.array_intersect(kind["shingles"], "own"))
            shared = first + F.size(F.array_intersect(kind["repeats"], own_repeats))
            later = F.size(
                F.filter("again", lambda own: F.array_contains(kind["shingles"], own))
            )
            missing = F.size(kind["shingles"]) + F.size(kind["repeats"]) - shared
            # The union starts from the window's shingles at weight 1, which is right for the rest.
            correction = kind["weight"] * missing - (1 - kind["weight"]) * (
                first + later
            )
            return F.struct(
                (kind["weight"] * shared).alias("shared"), correction.alias("union")
            )

        paired = paired.withColumn(
            "overlaps", optimization_barrier(F.transform("classes", overlap))
        )
        shared, union = (
            array_sum(F.col("overlaps")[n], "double") for n in ("shared", "union")
        )
        return paired.withColumn(
            "similarity", F.round(shared / (F.size("own") + union), _DECIMAL_PLACES)
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """The distinct items, with their word ``hashes``, ``size`` in words and ``fingerprint``."""
        words = benchmark.select("item_id", _word_hashes())
        distinct = words.groupBy("hashes").agg(F.min("item_id").alias("item_id"))
        return distinct.filter(F.size("hashes") > 0).select(
            F.struct("item_id", F.xxhash64("hashes").alias("text_hash")).alias("item"),
            "hashes",
            F.size("hashes").alias("size"),
            simhash("hashes").alias("fingerprint"),
        )

    def _width(self) -> Column:
        """The words in a shingle of an item of this ``size``."""
        return F.least("size", F.lit(self.width))

    def _shingle(self, position: Column, width: Column) -> Column:
        words = (
            F.when(width > n, F.col("hashes")[position + n]) for n in range(self.width)
        )
        return F.xxhash64(*words)

    def _shingles(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Every ``shingle`` of ``width`` words in ``hashes``, with its ``position``."""
        placed = rows.withColumn(
            "position", F.explode(_shingle_start_positions(F.col("width")))
        )
        shingle = self._shingle(F.col("position"), F.col("width"))
        return placed.select(*kept, "position", shingle.alias("shingle"))

    def _weighted_shingles(self, items: DataFrame) -> DataFrame:
        shingles = self._shingles(items.withColumn("width", self._width()), "item")
        counted = shingles.groupBy("item", "shingle").count()
        weights = counted.groupBy("shingle").agg(
            (1 / (1 + F.log(F.count("*")))).alias("weight")
        )
        return counted.join(weights, "shingle")

    def _needed_hits(self, words: Column) -> Column:
        """How many of its shingles a window of so many words must share to reach the threshold."""
        return F.ceil(
            (words - F.col("width") + 1) * (self.threshold - 10.0**-_DECIMAL_PLACES)
        ).cast("int")

    def _hits(self, texts: DataFrame, known: DataFrame, sizes: list[int]) -> DataFrame:
        """Each ``row`` and ``width`` with enough known shingles, whose positions are ``hits``."""
        least_sizes = {min(size, self.width): size for size in reversed(sizes)}
        widths = ({"width": width, "size": size} for width, size in least_sizes.items())
        sized = texts.select("row", _word_hashes()).withColumn(
            "words", F.size("hashes")
        )
        sized = sized.select(
            "*", F.inline(literal_array(widths, "struct<width: int, size: int>"))
        )
        only_alone = F.col("width") < min(self.min_words, self.width)
        sized = sized.filter(~only_alone | (F.col("words") == F.col("width")))
        sized = sized.withColumn("needed", self._needed_hits(F.least("words", "size")))
        return (
            _semi_join_shingles(self._shingles(sized, "row", "width", "needed"), known)
            .groupBy("row", "width", "needed")
            .agg(F.sort_array(F.collect_set("position")).alias("hits"))
            .filter(F.size("hits") >= F.col("needed"))
        )

    def _windows(
        self, documents: DataFrame, items: DataFrame, known: DataFrame
    ) -> DataFrame:
        """The ``hashes`` of each window of an item's ``size`` that has enough known shingles."""
        # N distinct sizes take a benchmark of N * N / 2 words, so their list is short.
        sizes = sorted(row.size for row in items.select("size").distinct().collect())
        texts = documents.select(
            optimization_barrier(row_key(documents)).alias("row"), "text"
        )
        hits = self._hits(texts, known, sizes)
        suspects = texts.join(broadcast_if_light(hits, 4 * F.size("hits")), "row")
        sized = suspects.select("row", "width", "hits", _word_hashes())
        sized = sized.withColumn("size", F.explode(literal_array(sizes, "int")))
        may_match = (F.col("size") >= self.min_words) | (
            F.col("size") == F.size("hashes")
        )
        sized = sized.filter((self._width() == F.col("width")) & may_match)
        words = F.least("size", F.size("hashes"))

        # Each window is made once, from the first hit in it: it starts after the hit before,
        # and late enough to reach the needed number of hits.
        hit = sized.select("*", F.posexplode("hits").alias("number", "hit"))
        previous = F.coalesce(F.get("hits", F.col("number") - 1), F.lit(-1))
        reached = F.get("hits", F.col("number") + self._needed_hits(words) - 1)
        first = F.greatest(previous + 1, reached + F.col("width") - words)
        last = F.least("hit", F.size("hashes") - words)
        starts = F.when(reached.isNotNull() & (first <= last), F.sequence(first, last))
        return hit.withColumn("start", F.explode(starts)).select(
            "row",
            "start",
            "size",
            F.slice("hashes", F.col("start") + 1, words).alias("hashes"),
        )

    def _candidates(self, windows: DataFrame, items: DataFrame) -> DataFrame:
        """Pair each window with the items of its size whose fingerprints are within the radius.

        Such a pair differs in at most ``radius // blocks`` bits of some block. So the index holds
        each block of an item with every such change, and a window looks up its own blocks.
        """
        slack = self.radius // self.blocks
        blocks = block_bit_ranges(self.blocks)
        masks = literal_array(map(bit_mask, blocks), "long")
        changes = (
            {"block": number, "change": bit_mask(flipped)}
            for number, bits in enumerate(blocks)
            for flips in range(slack + 1)
            for flipped in combinations(bits, flips)
        )

        def key(fingerprint: Column) -> Column:
            return F.xxhash64(
                "size", "block", fingerprint.bitwiseAND(masks[F.col("block")])
            )

        every_change = F.inline(
            literal_array(changes, "struct<block: int, change: long>")
        )
        index = items.select("*", every_change).select(
            key(F.col("fingerprint").bitwiseXOR(F.col("change"))).alias("key"),
            "item",
            F.col("fingerprint").alias("target"),
        )
        probes = windows.withColumn(
            "fingerprint", optimization_barrier(simhash("hashes"))
        )
        probes = probes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        )
        probes = probes.withColumn("key", key(F.col("fingerprint")))
        met = probes.join(broadcast_if_small(index), "key")

        difference = F.col("fingerprint").bitwiseXOR(F.col("target"))
        close_blocks = (
            F.when(F.bit_count(difference.bitwiseAND(masks[number])) <= slack, number)
            for number in range(self.blocks)
        )
        is_close = (
            hamming_distance(F.col("fingerprint"), F.col("target")) <= self.radius
        )
        once = met.filter(is_close & (F.col("block") == F.coalesce(*close_blocks)))
        return once.select("row", "start", "item", "size", "hashes")


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return optimization_barrier(hash_words(words)).alias("hashes")


def _shingle_start_positions(width: Column) -> Column:
    """Where a shingle of ``width`` words can start in ``hashes``; null if nowhere."""
    last = F.size("hashes") - width
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _repeat_occurrence_hashes(shingle: Column | str, count: Column) -> Column:
    """A hash of its own for each occurrence of a shingle but the first, so that sets can count."""
    later = F.array_repeat(shingle, count.cast("int") - 1)
    return F.transform(later, lambda own, number: F.xxhash64(own, number))


def _semi_join_shingles(shingles: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose ``shingle`` is also one of ``known``.

    If those are too many to broadcast, a Bloom filter of a bounded size first stops most of the
    other rows, so that not every word of the corpus is shuffled.
    """
    known = materialize(known.select("shingle").distinct())
    if known.count() <= MAX_BROADCAST_ROWS:
        return shingles.join(F.broadcast(known), "shingle", "semi")
    slot = F.pmod("shingle", F.lit(MAX_BROADCAST_ROWS))
    bits = F.expr(
        "shiftleft(1L, int(shingle >> 58)) | shiftleft(1L, int(shingle >> 52))"
    )
    bloom = known.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("filled"))
    passes = (slot == F.col("slot")) & (bits.bitwiseAND(F.col("filled")) == bits)
    return shingles.join(F.broadcast(bloom), passes, "semi").join(
        known, "shingle", "semi"
    )
