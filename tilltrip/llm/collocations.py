"""Per-language collocation mining: phrases whose words are strongly associated.

Each phrase is split in two at every word boundary, and each split is scored with the Dice
coefficient. The phrase's score is the minimum over its splits, so all its words must be associated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilltrip.llm.language import UNDETERMINED
from tilltrip.llm.ngrams import find_frequent_ngrams
from tilltrip.operators.ordering import top_n_per_group
from tilltrip.operators.partitioning import salted_join
from tilltrip.session import broadcast_if_small, materialize

# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationMiner:
    """Mines phrases of 2 to ``longest`` words that occur at least ``min_count`` times per language.

    Documents must have ``text`` and ``lang`` columns. Only ASCII letters are lowercased, and phrases
    never span a line break or any of ``.,;:!?``. A phrase is dropped if at least
    ``absorbed_percent`` percent of its occurrences are inside a single longer frequent phrase.

    A null language is treated as ``und`` and a null text as empty. Duplicate rows are all counted,
    and empty input yields no phrases. Long texts are not truncated, so memory grows with length.
    """

    min_count: int = 30
    longest: int = 4
    absorbed_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.longest < 2:
            raise ValueError("Phrases need a count of at least 1 and at least 2 words")

    def top(self, documents: DataFrame, limit: int) -> DataFrame:
        """Return the top :meth:`phrases` per language, ranked by score, count, then byte order."""
        order_by = [F.desc("score"), F.desc("count"), F.asc("phrase")]
        return top_n_per_group(
            materialize(self.phrases(documents)), "lang", order_by, limit
        )

    def phrases(self, documents: DataFrame) -> DataFrame:
        """Return the exact ``count`` and ``score`` for each ``lang`` and ``phrase``.

        ``left_count`` and ``right_count`` are the part counts of the lowest-scoring split, with ties
        going to the earliest split. ``lang_words`` is the total word count for the language.
        """
        texts = documents.select(
            F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        ngrams = find_frequent_ngrams(texts, self.longest, self.min_count)
        candidates = materialize(
            self._standing_alone(ngrams.filter(F.col("words") >= 2))
        )
        lang_totals = ngrams.filter(F.col("words") == 0).selectExpr(
            "lang", "count AS lang_words"
        )
        return _with_weakest_split(candidates, ngrams).join(
            broadcast_if_small(lang_totals), "lang"
        )

    def _standing_alone(self, candidates: DataFrame) -> DataFrame:
        """Drop candidates that are subsumed by a longer candidate.

        A phrase is at least as frequent as any phrase containing it, so only phrases that are one
        word longer need to be checked.
        """
        subphrases = F.array(
            *(_subphrase(start, F.col("words") - 1) for start in (1, 2))
        )
        longer_counts = (
            candidates.filter(F.col("words") > 2)
            .select("lang", F.explode(subphrases).alias("phrase"), "count")
            .groupBy("lang", "phrase")
            .agg(F.max("count").alias("longer_count"))
        )
        is_subsumed = 100 * _widen_count(
            "longer_count"
        ) >= self.absorbed_percent * _widen_count("count")
        joined = candidates.join(longer_counts, ["lang", "phrase"], "left")
        return joined.filter(~is_subsumed.eqNullSafe(True)).drop("longer_count")


def dice_score(count_col: str, left_count_col: str, right_count_col: str) -> Column:
    """Return the Dice coefficient, ``2 * count / (left + right)``, in integer millionths."""
    denominator = _widen_count(left_count_col) + _widen_count(right_count_col)
    return F.call_function("div", 2 * MAX_SCORE * _widen_count(count_col), denominator)


def _with_weakest_split(candidates: DataFrame, ngrams: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    sides = F.posexplode(
        F.array(_subphrase(1, split_pos), _subphrase(split_pos + 1, F.col("words")))
    )
    parts = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    parts = parts.select(
        "lang", "phrase", "count", split_pos, sides.alias("side", "part")
    )

    # Salt the join: common words appear in many phrases, which skews the join key.
    key_counts = parts.groupBy("lang", "part").agg(F.count("*").alias("uses"))
    part_counts = ngrams.selectExpr("lang", "phrase AS part", "count AS part_count")
    lookup = materialize(key_counts.join(part_counts, ["lang", "part"]))
    parts_with_counts = salted_join(parts, lookup, ["lang", "part"], F.col("phrase"))

    count_cols = ("left_count", "right_count")
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("part_count"))) for side in range(2)
    )
    splits = parts_with_counts.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "count", split_pos
    )
    splits = splits.agg(
        *(expr.alias(name) for expr, name in zip(side_counts, count_cols))
    )
    weakest_split = F.min(
        F.struct(
            dice_score("count", *count_cols).alias("score"), split_pos, *count_cols
        )
    )
    scored = splits.groupBy("lang", "phrase", "count").agg(
        weakest_split.alias("weakest")
    )
    return scored.select("lang", "phrase", "count", "weakest.*").drop("cut")


def _subphrase(start: Column | int, num_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, num_words), " ")


def _widen_count(count_col: str) -> Column:
    """Cast a count column to decimal so that multiplying it does not overflow."""
    return F.col(count_col).cast("decimal(20, 0)")
