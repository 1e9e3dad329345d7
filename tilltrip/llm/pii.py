"""Finding personal data by weak supervision, with built-in functions only.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. From the
counts of all vote patterns, expectation-maximisation estimates how reliable every labeler is. The
resulting soft labels train a logistic span classifier, which runs as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.llm import pii_rules
from tilltrip.llm.columns import optimization_barrier, row_key
from tilltrip.llm.joins import broadcast_if_light
from tilltrip.llm.pii_rules import (
    CONTEXT_CHARACTERS,
    KINDS,
    CANDIDATE_PATTERNS,
    CandidatePattern,
)
from tilltrip.llm.weak_supervision import (
    fit_logistic,
    log_odds,
    estimate_reliabilities,
    sigmoid,
)
from tilltrip.session import materialize

# Where votes are absent or cancel out, a candidate is more likely harmless than not.
_PRIOR_LOG_ODDS = -0.7
_SPAN_BYTES = 72


@dataclass(frozen=True)
class SpanClassifier:
    """Each labeler's reliability, and logistic weights for the kinds and then for the signals."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanClassifier:
        """Learn from all candidates. The numbers of kinds and signals bound what is fetched."""
        patterns = sorted(candidates.groupBy("kind", "signals").count().collect())
        kinds = np.eye(len(KINDS))[[KINDS.index(kind) for kind, _, _ in patterns]]
        packed, counts = (
            np.array([row[1:] for row in patterns], np.int64).reshape(-1, 2).T
        )
        signals = packed[:, None] >> np.arange(len(_signal_columns())) & 1

        labelers = pii_rules.labeling_functions()
        signs = np.array([sign for sign, _ in labelers.values()])
        reliability = estimate_reliabilities(signals[:, : len(signs)] * signs, counts)
        by_votes = np.zeros(signals.shape[1])
        by_votes[: len(signs)] = signs * log_odds(reliability)
        prior = np.append(np.full(len(KINDS), _PRIOR_LOG_ODDS), by_votes)

        features = np.hstack([kinds, signals])
        has_support = signals[:, : len(signs)] @ (signs > 0) > 0
        weights = fit_logistic(
            features, sigmoid(features @ prior) * has_support, counts, prior
        )
        return cls(dict(zip(labelers, reliability.tolist())), weights)

    def probability(self) -> Column:
        """The chance that the candidate in ``kind`` and ``signals`` is personal data."""
        by_kind, by_signal = np.split(self.weights, [len(KINDS)])
        terms = (
            F.getbit("signals", F.lit(n)) * own
            for n, own in enumerate(by_signal.tolist())
        )
        return 1 / (
            1 + F.exp(-sum(terms, literal_array(by_kind, "double")[_kind_index()]))
        )


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each row's ``doc_id``, ``text`` and ``spans`` of personal data, by start and then by kind.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``is_base`` and
    ``probability``. Valid emails, IP addresses, cards and international phone numbers are base
    spans and always stay. Any other candidate needs ``threshold`` and may not lie inside another
    span. Null and empty texts have no spans, and repeated rows all get the same. An empty table
    gives no rows. A very long text is searched whole, and all its spans come in its one row.
    """
    texts = documents.select(
        optimization_barrier(row_key(documents)).alias("row"), "text"
    )
    candidates = materialize(find_candidate_spans(texts))
    scored = candidates.withColumn(
        "probability", SpanClassifier.fit(candidates).probability()
    )
    accepted = scored.filter(F.col("is_base") | (F.col("probability") >= threshold))

    in_order = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), F.desc("is_base"), "kind"
    )
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    outer = accepted.withColumn("covered", F.coalesce(covered, F.lit(0)))
    span = F.struct(
        "start", _kind_index().alias("rank"), "end", "kind", "is_base", "probability"
    )
    found = outer.filter("is_base OR end > covered").groupBy("row")
    found = found.agg(F.sort_array(F.collect_list(span)).alias("spans"))

    joined = texts.join(
        broadcast_if_light(found, _SPAN_BYTES * F.size("spans")), "row", "left"
    )
    spans = F.transform(
        F.coalesce("spans", F.array()), lambda own: own.dropFields("rank")
    )
    return joined.select("row.doc_id", "text", spans.alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """``text`` with each of its sorted ``spans`` replaced by the kind in angle brackets."""

    def replace(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["end"] + 1, span["start"] - done["end"])
        marked = F.concat(
            done["text"], kept, F.lit("<"), F.upper(span["kind"]), F.lit(">")
        )
        return F.struct(
            marked.alias("text"), F.greatest(done["end"], span["end"]).alias("end")
        )

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substr(text, done["end"] + 1))

    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(spans, nothing, replace, finish)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """The candidates of each distinct ``row``, with the votes and traits as bits of ``signals``."""
    may_be_base = F.col("proposer").isin(
        [n for n, own in enumerate(CANDIDATE_PATTERNS) if own.is_base]
    )
    signals = sum(
        F.when(own, 1 << bit).otherwise(0) for bit, own in enumerate(_signal_columns())
    )
    checked = _matches(texts).withColumn(
        "is_valid", optimization_barrier(pii_rules.is_valid())
    )
    voted = checked.select(
        "row",
        "proposer",
        "number",
        "kind",
        "gap",
        F.length("span").alias("length"),
        (may_be_base & F.coalesce("is_valid", F.lit(True))).alias("is_base"),
        signals.alias("signals"),
    )
    # A match ends after all matches and gaps up to its own.
    so_far = Window.partitionBy("row", "proposer").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    start = (F.col("end") - F.col("length")).alias("start")
    placed = voted.distinct().withColumn("end", end)
    return placed.select("row", "kind", start, "end", "is_base", "signals")


def _matches(texts: DataFrame) -> DataFrame:
    """Each proposer's matches by ``number``, with the length and the end of the gap ``before``."""
    hints = list(dict.fromkeys(own.hint for own in CANDIDATE_PATTERNS))
    hinted = texts.withColumn(
        "hints", optimization_barrier(F.array(*map(F.col("text").rlike, hints)))
    )

    def search(own: CandidatePattern) -> Column:
        is_hinted = F.col("hints")[hints.index(own.hint)]
        return F.when(is_hinted, F.regexp_extract_all("text", F.lit(own.pattern), 0))

    searches = F.posexplode(F.array(*map(search, CANDIDATE_PATTERNS))).alias(
        "proposer", "span"
    )
    matched = hinted.select("row", "text", searches).filter(F.size("span") > 0)
    proposer = F.col("proposer")
    gaps = (
        F.when(proposer == n, F.split("text", own.pattern))
        for n, own in enumerate(CANDIDATE_PATTERNS)
    )
    pieces = F.posexplode(F.arrays_zip("span", F.coalesce(*gaps).alias("gap")))
    paired = matched.select("row", proposer, pieces.alias("number", "piece"))
    return paired.filter(F.col("piece.span").isNotNull()).select(
        "row",
        proposer,
        "number",
        "piece.span",
        literal_array((own.kind for own in CANDIDATE_PATTERNS), "string")[
            proposer
        ].alias("kind"),
        F.right("piece.gap", F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.length("piece.gap").alias("gap"),
    )


def _signal_columns() -> list[Column]:
    return [
        *(votes for _, votes in pii_rules.labeling_functions().values()),
        *pii_rules.span_features(),
    ]


def _kind_index() -> Column:
    return (F.array_position(literal_array(KINDS, "string"), F.col("kind")) - 1).cast(
        "int"
    )
