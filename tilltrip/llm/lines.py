"""Removing lines that repeat, exactly or nearly, anywhere in a corpus. Built-in functions only.

Equal lines are merged first. The distinct ones get SimHashes of their character n-grams and are
joined on pigeonhole blocks of those. Only fingerprints are shuffled, and only paired texts
fetched. Edit similarity decides a link, and the first occurrence of each connected group stays.

Pairs are checked in three rounds, each of which skips those that are connected by then: lines with
the hubs of large groups, every line with its closest neighbour, and all the rest. The last are
compared in tiles of lines and never stored, as they can be far more than the lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.block_join import BlockJoin, build_key_masks
from tilltrip.llm.columns import optimization_barrier, row_key
from tilltrip.llm.edit_search import max_edit_distance, find_cross_component_candidates
from tilltrip.llm.joins import broadcast_if_light
from tilltrip.llm.line_prints import (
    LINE_KEY_COLUMNS,
    FINGERPRINT_COLUMNS,
    fingerprint_lines,
    is_primary_scale,
    line_id,
    normalize_line,
)
from tilltrip.llm.links import with_component
from tilltrip.operators.components import find_connected_components
from tilltrip.operators.partitioning import salted_join
from tilltrip.session import broadcast_if_small, materialize, release_unused

# Up to this many characters, the edit distance costs less than any estimate of it.
_SHORT_TEXT_LENGTH = 200
# Lines are first compared in pieces of so many words. With enough pieces that is far cheaper.
_CHUNK_WORD_COUNTS = (16, 128, 1024)
_MIN_CHUNKS = 16
_SHORT_WORD_LENGTH = 4
_MAX_SKIPPED_WORDS = 2_000
# In UTF-8, a character's first byte is followed by up to three in this range.
_CONTINUATION_BYTES = (b"\x80", b"\xbf")
_MAX_CONTINUATION_BYTES = 3


@dataclass(frozen=True)
class LineDeduplicator:
    """Keeps one occurrence of each group of linked lines in rows of ``doc_id`` and ``text``.

    Lines are compared as their lower-cased words, without punctuation. Two are linked if their edit
    distance leaves the share ``min_similarity`` of the longer one. The occurrence that stays is the
    first in the document with the smallest id, null first. Lines without a word always stay.

    Every link is exact, but some can be missed, mostly between lines with edits all over. Lines
    are compared if their three fingerprints differ in at most ``max_distance`` bits in all and
    they share a key, as they must if two fingerprints are within ``radius``. ``exhaustive`` adds
    a search that misses nothing, at a cost that grows with the square of the number of lines.
    ``tile_lines`` affects the speed alone. ``ignore_numbers`` makes all runs of digits compare
    equal, which catches dates and page numbers, but also table rows that differ in their figures.

    A null text stays null. Rows equal in id and text are one document and get the same result. An
    empty table gives no rows. A very long line is fingerprinted in linear time; comparing it with a
    partner takes quadratic time only if that cannot be settled piece by piece.
    """

    min_similarity: float = 0.85
    radius: int = 4
    max_distance: int = 48
    exhaustive: bool = False
    tile_lines: int = 512
    ignore_numbers: bool = False

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 0 <= self.radius <= 16):
            raise ValueError(
                "The similarity must be above 0 and at most 1, the radius 0 to 16"
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its remaining ``text``, ``n_lines`` before, and ``n_removed``."""
        texts = documents.select(
            optimization_barrier(row_key(documents)).alias("row"), "text"
        )
        removed = broadcast_if_light(self._removed(texts), 4 * F.size("removed"))
        release_unused(documents.sparkSession)
        marked = texts.join(removed, "row", "left")
        split = marked.withColumn("lines", optimization_barrier(F.split("text", "\n")))
        staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
        rest = F.array_join(
            F.transform(staying, lambda line_no: F.col("lines")[line_no]), "\n"
        )
        return split.select(
            "row.doc_id",
            F.when(F.col("removed").isNull(), F.col("text"))
            .otherwise(rest)
            .alias("text"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )

    def _removed(self, texts: DataFrame) -> DataFrame:
        """Each ``row`` with the numbers of its lines that are not the first of their group."""
        if self.ignore_numbers:
            texts = texts.withColumn("text", F.regexp_replace("text", r"\p{Nd}+", "0"))
        printed = materialize(fingerprint_lines(texts, self.min_similarity))
        release_unused(texts.sparkSession)
        lines = materialize(
            printed.groupBy(*LINE_KEY_COLUMNS, "scale", *FINGERPRINT_COLUMNS).count()
        )
        places = printed.filter(is_primary_scale()).select(
            *LINE_KEY_COLUMNS, "row", "line_no"
        )
        members = _build_root_lookup(
            self._roots(lines, partial(_materialize_line_texts, texts, places))
        )

        own = lines.filter(is_primary_scale()).select(
            *LINE_KEY_COLUMNS, F.col("count").alias("uses")
        )
        repeated = own.join(members, [*LINE_KEY_COLUMNS], "left").filter(
            "uses > 1 OR root IS NOT NULL"
        )
        groups = materialize(repeated.withColumn("root", F.coalesce("root", line_id())))
        place = F.struct("row", "line_no")
        grouped = materialize(
            salted_join(places, groups, [*LINE_KEY_COLUMNS], place).drop(
                *LINE_KEY_COLUMNS
            )
        )
        firsts = grouped.groupBy("root").agg(F.min(place).alias("first"))
        kept = firsts.selectExpr("first.row", "first.line_no AS kept")
        marks = grouped.drop("root").unionByName(kept, allowMissingColumns=True)
        removed = F.array_except(F.collect_set("line_no"), F.collect_set("kept"))
        return (
            marks.groupBy("row")
            .agg(removed.alias("removed"))
            .filter(F.size("removed") > 0)
        )

    def _roots(
        self, lines: DataFrame, spell: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Hang every linked line on the least line of its group."""
        count = lines.count()
        masks = build_key_masks(self.radius, count)
        join = BlockJoin(masks, self.max_distance, self.min_similarity, self.tile_lines)
        pairs = materialize(join.hub_pairs(lines))
        roots = pairs.select("node", "parent")
        if not pairs.isEmpty():
            roots = find_connected_components(
                self._links(roots, spell(_count_pairs_per_line(pairs)))
            )

        grouped = _assign_components(lines, roots)
        paired = materialize(
            grouped.join(
                broadcast_if_small(join.paired_lines(grouped)), [*LINE_KEY_COLUMNS]
            )
        )
        spelled = spell(paired.select(line_id(), F.lit(1).alias("uses")).distinct())
        # Fewer lines fit the same disk with more keys each.
        join = replace(
            join, keys_per_pass=join.keys_per_pass * (count + 1) // (paired.count() + 1)
        )
        neighbours = materialize(join.neighbour_pairs(paired))
        roots = find_connected_components(roots.union(self._links(neighbours, spelled)))
        release_unused(lines.sparkSession)

        if self.exhaustive:
            spelled = spell(
                lines.filter(is_primary_scale()).select(
                    line_id(), F.lit(1).alias("uses")
                )
            )
            texts = with_component(spelled.drop("uses"), "line", roots)
            rest = find_cross_component_candidates(texts, self.min_similarity).toDF(
                "node", "parent"
            )
            return find_connected_components(roots.union(self._links(rest, spelled)))
        texts = with_component(spelled, "line", roots).withColumnRenamed(
            "component", "group"
        )
        is_similar = partial(texts_similar, min_similarity=self.min_similarity)
        links = join.links(
            _assign_components(paired.drop("component"), roots), texts, is_similar
        )
        return find_connected_components(roots.union(links))

    def _links(self, pairs: DataFrame, spelled: DataFrame) -> DataFrame:
        """The pairs whose texts are similar enough."""
        for end, other_end in (("node", "parent"), ("parent", "node")):
            lookup = spelled.withColumnsRenamed({"line": end, "text": f"{end}_text"})
            pairs = salted_join(pairs, lookup, [end], F.col(other_end))
        is_similar = texts_similar(
            F.col("node_text"), F.col("parent_text"), self.min_similarity
        )
        return pairs.filter(is_similar).select("node", "parent")


def texts_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Whether two texts reach an edit similarity.

    A common start and end leave the edit distance as it is, so only the middles are compared.
    """

    def without_start(both: Column) -> Column:
        one, other = both[0], both[1]
        shorter = F.least(F.length(one), F.length(other))
        head = _common_affix_bytes(one, other, shorter, at_end=False)
        return _bind_once(head, lambda cut: without_end(one, other, cut, shorter - cut))

    def without_end(one: Column, other: Column, head: Column, most: Column) -> Column:
        def middles(cut: Column) -> Column:
            kept = (
                F.substring(own, head + 1, F.length(own) - cut) for own in (one, other)
            )
            return _bind_once(F.array(*(own.cast("string") for own in kept)), judge)

        return _bind_once(
            head + _common_affix_bytes(one, other, most, at_end=True), middles
        )

    def judge(both: Column) -> Column:
        one, other = both[0], both[1]
        longer = F.greatest(F.length(one), F.length(other))
        shared = F.length(left) - F.length(one)
        allowed = max_edit_distance(longer + shared, min_similarity)
        directly = F.call_function("levenshtein", one, other, allowed) >= 0
        words = F.array(F.split(one, " "), F.split(other, " "))
        in_steps = _bind_once(
            words, lambda own: is_edit_similar(own[0], own[1], min_similarity, shared)
        )
        return (longer <= allowed) | F.when(
            longer <= _SHORT_TEXT_LENGTH, directly
        ).otherwise(in_steps)

    return _bind_once(F.array(left.cast("binary"), right.cast("binary")), without_start)


def is_edit_similar(
    left: Column, right: Column, min_similarity: float, shared: Column | int = 0
) -> Column:
    """Whether two arrays of words, joined by spaces, reach an edit similarity.

    Replacing whole words, or editing piece by piece, is one way to edit them, so if that is cheap
    enough it settles the matter. Only the other pairs pay for the distance of the whole lines.
    ``shared`` characters that were cut from the ends of both still count towards their lengths.
    """
    joined = [F.array_join(words, " ") for words in (left, right)]
    lengths = [F.length(line) for line in joined]
    allowed = max_edit_distance(F.greatest(*lengths) + shared, min_similarity)

    def by_pieces(words_per_piece: int) -> Column:
        pieces = F.ceil(F.size(left) / words_per_piece)

        def piece(words: Column, number: Column) -> Column:
            start, stop = (
                F.floor(F.size(words) * n / pieces) for n in (number, number + 1)
            )
            return F.array_join(F.slice(words, start + 1, stop - start), " ")

        def spend(edits_left: Column, number: Column) -> Column:
            distance = F.levenshtein(piece(left, number), piece(right, number))
            return F.when(edits_left < 0, edits_left).otherwise(edits_left - distance)

        edits_left = F.aggregate(F.sequence(F.lit(0), pieces - 1), allowed, spend)
        return (pieces >= _MIN_CHUNKS) & (edits_left >= 0)

    by_words = _word_alignment_cost(left, right) <= allowed
    as_a_whole = F.call_function("levenshtein", *joined, allowed) >= 0
    is_possible = F.abs(lengths[0] - lengths[1]) <= allowed
    return is_possible & reduce(
        or_, [by_words, *map(by_pieces, _CHUNK_WORD_COUNTS), as_a_whole]
    )


def _word_alignment_cost(left: Column, right: Column) -> Column:
    """The edits that it takes to keep some common words and replace all that lies between them.

    Each left word is sought in the next few right ones, the more the longer none was found. A short
    word turns up by chance, and so has to be the very next.
    """

    def state(used: Column, passed: Column, cost: Column) -> Column:
        return F.struct(used.alias("used"), passed.alias("passed"), cost.alias("cost"))

    def with_gap(done: Column, words: Column) -> Column:
        skipped = (
            F.length(F.array_join(F.slice(right, done["used"] + 1, words), "")) + words
        )
        return done["cost"] + F.greatest(done["passed"], skipped)

    def step(done: Column, word: Column) -> Column:
        used = done["used"]
        passed = done["passed"]
        zero = F.lit(0)
        ahead = F.slice(
            right,
            used + 1,
            F.least(passed + _SHORT_WORD_LENGTH, F.lit(_MAX_SKIPPED_WORDS)),
        )
        place = F.array_position(ahead, word).cast("int")
        is_found = (F.length(word) > _SHORT_WORD_LENGTH) & (place > 0)
        return (
            F.when(
                word == F.get(right, used), state(used + 1, zero, done["cost"] + passed)
            )
            .when(is_found, state(used + place, zero, with_gap(done, place - 1)))
            .otherwise(state(used, passed + F.length(word) + 1, done["cost"]))
        )

    start = state(F.lit(0), F.lit(0), F.lit(0))
    return F.aggregate(
        left, start, step, lambda done: with_gap(done, F.size(right) - done["used"])
    )


def _common_affix_bytes(
    one: Column, other: Column, most: Column, at_end: bool
) -> Column:
    """The bytes, up to ``most``, of the whole characters that start or end two UTF-8 texts.

    They are found by bisection. Bytes can be cut anywhere at once, where characters are counted.
    """

    def grow(found: Column, bit: Column) -> Column:
        size = found + F.call_function("shiftleft", F.lit(1), bit)
        ends = [F.substring(own, -size if at_end else 1, size) for own in (one, other)]
        return F.when((size <= most) & (ends[0] == ends[1]), size).otherwise(found)

    def shrink(size: Column, _: Column) -> Column:
        behind_cut = F.substring(one, -size if at_end else size + 1, 1)
        return size - behind_cut.between(*map(F.lit, _CONTINUATION_BYTES)).cast("int")

    common = F.aggregate(
        F.sequence(F.log2(most + 1).cast("int"), F.lit(0)), F.lit(0), grow
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_CONTINUATION_BYTES), common, shrink
    )


def _bind_once(value: Column, holds: Callable[[Column], Column]) -> Column:
    """Whether something ``holds`` for a value that is computed once, however often it is used."""
    return F.exists(F.array(value), holds)


def _assign_components(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component``: a number for each group of linked lines, and null for the other lines."""
    components = _build_root_lookup(roots).select(
        *LINE_KEY_COLUMNS, F.xxhash64("root").alias("component")
    )
    return lines.join(components, [*LINE_KEY_COLUMNS], "left")


def _count_pairs_per_line(pairs: DataFrame) -> DataFrame:
    """Each ``line`` of some pair, with the number of pairs that it is in as ``uses``."""
    ends = pairs.select(F.explode(F.array("node", "parent")).alias("line"))
    return ends.groupBy("line").agg(F.count("*").alias("uses"))


def _build_root_lookup(roots: DataFrame) -> DataFrame:
    """A lookup of every linked line with its ``root``, which may be that line itself."""
    hung = roots.select("node.*", F.col("parent").alias("root"))
    return broadcast_if_small(hung.union(roots.select("parent.*", "parent").distinct()))


def _materialize_line_texts(
    texts: DataFrame, places: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Store each wanted ``line`` with its ``uses`` and normalised ``text``, read from one place."""
    lookup = broadcast_if_small(wanted.select("line.*", "uses"))
    found = places.join(lookup, [*LINE_KEY_COLUMNS]).groupBy(*LINE_KEY_COLUMNS, "uses")
    firsts = found.agg(F.min(F.struct("row", "line_no")).alias("place"))
    needs = firsts.groupBy("place.row").agg(
        F.collect_list(F.struct(line_id(), "uses", "place.line_no")).alias("needs")
    )
    holders = texts.join(broadcast_if_light(needs, 72 * F.size("needs")), "row")
    split = holders.select(
        "needs", optimization_barrier(F.split("text", "\n")).alias("lines")
    )
    picked = split.select("lines", F.inline("needs"))
    text = normalize_line(F.col("lines")[F.col("line_no")]).alias("text")
    # Repeated rows would each give their lines.
    spelled = materialize(picked.select("line", "uses", text).distinct())
    release_unused(texts.sparkSession)
    return spelled
