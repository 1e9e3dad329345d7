"""Finding license notices in documents, with built-in functions only.

A text is cut into overlapping blocks of words, so that a notice lies whole in one of them however
its lines are broken. A containment join then finds every block that holds enough of a template's
words. Words are ordered by the number of documents that have them; a word of no template cannot be
shared with one, and is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.llm.columns import optimization_barrier, row_key
from tilltrip.llm.containment import containment_join
from tilltrip.llm.joins import broadcast_if_light
from tilltrip.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tilltrip.session import materialize

# In lower-cased text, a word is a run of digits, a to z and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 8
_NOTICE_BYTES = 64


@dataclass(frozen=True)
class LicenseScanner:
    """Looks for ``phrases`` and ``templates`` in rows of ``doc_id`` and ``text``, ignoring case.

    A block meets a template if it holds the share ``threshold`` of the template's distinct words.
    A template's blocks start at every multiple of its :func:`stride`, and are twice that long.

    A null text is empty and has no words. Repeated rows all get the same result, and an empty table
    gives no rows. A very long text is scanned whole, in time and memory that grow in proportion.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    threshold: float = 0.8

    def __post_init__(self) -> None:
        texts = [*self.phrases, *(template.text for template in self.templates)]
        if not (self.templates and self.phrases and all(map(words_of, texts))):
            raise ValueError(
                "A scan needs phrases and templates, and each of them needs a word"
            )

    def report(self, documents: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its ``n_words``, its ``places`` and its ``notices``.

        A place is the ``start_word`` of a phrase, from 0, with its ``label``. A notice is a
        ``label`` with its best ``containment``, and the ``start_word`` of the first such block.
        """
        worded = documents.select(
            optimization_barrier(row_key(documents)).alias("row"),
            optimization_barrier(_tokenize(F.col("text"))).alias("words"),
        )
        vocabulary = literal_array(_build_vocabulary(self.templates), "string")
        scanned = materialize(
            worded.select(
                "row",
                F.size("words").cast("long").alias("n_words"),
                self._places().alias("places"),
                F.array_intersect(vocabulary, "words").alias("known"),
            )
        )
        holders = (
            scanned.select(F.explode("known").alias("word")).groupBy("word").count()
        )

        matches = self._matches(worded, Counter(dict(holders.collect())))
        best = matches.groupBy("row", "label").agg(
            F.max("containment").alias("containment"),
            F.min_by("start", F.struct(-F.col("containment"), "start")).alias(
                "start_word"
            ),
        )
        notices = F.sort_array(
            F.collect_list(F.struct("label", "containment", "start_word"))
        )
        found = best.groupBy("row").agg(notices.alias("notices"))
        found = broadcast_if_light(found, _NOTICE_BYTES * F.size("notices"))
        return scanned.join(found, "row", "left").select(
            "row.doc_id",
            "n_words",
            "places",
            F.coalesce("notices", F.array()).alias("notices"),
        )

    def drop(self, documents: DataFrame, labels: Iterable[str]) -> DataFrame:
        """The rows of ``documents`` but those whose id has a phrase or notice with these labels."""
        found = F.concat("places.label", "notices.label")
        unwanted = literal_array(labels, "string")
        barred = self.report(documents).filter(F.arrays_overlap(found, unwanted))
        barred = broadcast_if_light(
            barred.selectExpr("doc_id AS barred_id").distinct(), F.lit(0)
        )
        return documents.join(
            barred, documents["doc_id"].eqNullSafe(barred["barred_id"]), "anti"
        )

    def _places(self) -> Column:
        def places_of(phrase: str, label: str) -> Column:
            first, *rest = words_of(phrase)

            def is_start(word: Column, place: Column) -> Column:
                follow = F.slice("words", place + 2, len(rest)) == literal_array(
                    rest, "string"
                )
                return (word == first) & follow

            def labelled(place: Column) -> Column:
                return F.struct(place.alias("start_word"), F.lit(label).alias("label"))

            starts = F.when(
                F.array_contains("words", first), _matching_positions(is_start)
            )
            return F.transform(F.coalesce(starts, F.array()), labelled)

        return F.sort_array(
            F.concat(*(places_of(*own) for own in self.phrases.items()))
        )

    def _matches(self, worded: DataFrame, holders: Counter[str]) -> DataFrame:
        """The ``row`` and ``start`` of every block that earns a ``label``, with its containment."""
        threshold = Fraction(str(self.threshold))

        def in_order(words: Iterable[str]) -> list[str]:
            return sorted(set(words), key=lambda word: (holders[word], word))

        def prefix(template: LicenseTemplate) -> list[str]:
            tokens = in_order(words_of(template.text))
            return tokens[: len(tokens) - math.ceil(threshold * len(tokens)) + 1]

        # A block without any word of a prefix joins nothing, and so is never built.
        every_prefix = sorted(
            {word for template in self.templates for word in prefix(template)}
        )
        marks = optimization_barrier(
            _matching_positions(lambda word, _: word.isin(every_prefix))
        )
        by_stride = []
        for step in sorted(set(map(stride, self.templates))):
            own = [template for template in self.templates if stride(template) == step]
            prefixes = sorted({word for template in own for word in prefix(template)})
            by_stride.append(_blocks(step, prefixes, in_order(_build_vocabulary(own))))
        blocks = worded.withColumn("marks", marks).select(
            "row", F.inline(F.concat(*by_stride))
        )

        lists = pa.list_(pa.string())
        columns = {
            "label": [own.label for own in self.templates],
            "stride": pa.array(map(stride, self.templates), pa.int32()),
            "template_tokens": [in_order(words_of(own.text)) for own in self.templates],
            "required": pa.array(
                (words_of(own.required) for own in self.templates), lists
            ),
            "excluded": pa.array(
                (words_of(own.excluded) for own in self.templates), lists
            ),
        }
        templates = worded.sparkSession.createDataFrame(pa.table(columns))
        has_required = F.size(F.array_except("required", "tokens")) == 0
        met = containment_join(blocks, templates, threshold, "stride")
        return met.filter(has_required & ~F.arrays_overlap("excluded", "tokens"))


def words_of(text: str) -> list[str]:
    """The words of a phrase or template."""
    return re.findall(WORD_PATTERN, text.lower())


def stride(template: LicenseTemplate) -> int:
    """The least power of two, from 8, that is no less than the template's number of words."""
    return max(1 << (len(words_of(template.text)) - 1).bit_length(), _MIN_STRIDE)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _build_vocabulary(templates: Iterable[LicenseTemplate]) -> list[str]:
    texts = (f"{own.text} {own.required} {own.excluded}" for own in templates)
    return sorted({word for text in texts for word in words_of(text)})


def _matching_positions(is_wanted: Callable[[Column, Column], Column]) -> Column:
    """The places in ``words`` for which ``is_wanted(word, place)`` holds."""
    return F.array_compact(
        F.transform("words", lambda word, n: F.when(is_wanted(word, n), n))
    )


def _blocks(step: int, prefixes: list[str], vocabulary: list[str]) -> Column:
    """The blocks of one stride that hold a word of ``prefixes`` at one of the places ``marks``."""

    def starts_around(place: Column) -> Column:
        start = place - place % step
        return F.array(F.greatest(start - step, F.lit(0)), start)

    def block(start: Column) -> Column:
        words = F.slice("words", start + 1, 2 * step)
        tokens = F.array_intersect(literal_array(vocabulary, "string"), words)
        return F.struct(
            F.lit(step).alias("stride"), start.alias("start"), tokens.alias("tokens")
        )

    places = F.filter("marks", lambda place: F.col("words")[place].isin(prefixes))
    return F.transform(
        F.array_distinct(F.flatten(F.transform(places, starts_around))), block
    )
