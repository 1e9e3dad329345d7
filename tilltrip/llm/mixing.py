"""Weighted source mixing, meeting each token budget with a subset sum of document lengths.

Each source is repeated for as many full epochs as fit its target. To fill the remainder, documents
are counted by exact length, a bounded knapsack decides how many of each length to sample, and a
seeded hash decides which ones. The knapsack only sees counts, so its cost depends on the number of
distinct lengths rather than the size of the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilltrip.llm.columns import word_count
from tilltrip.llm.knapsack import fit_budget
from tilltrip.session import broadcast_if_small, collect_at_most, materialize

MAX_SOURCES = 500_000
_TARGETS_SCHEMA = "source struct<name: string>, source_size long, target double, epochs int, rest long"

WeightFunction = Callable[[list[str | None]], Sequence[float]]


def cyclic_weights(*pattern: float) -> WeightFunction:
    """Return a weight function that assigns the weights in ``pattern`` to sources round-robin."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


@dataclass(frozen=True)
class Mixture:
    """Resamples documents with ``doc_id``, ``text`` and ``source`` to match target source weights.

    ``weigh`` receives all source names, sorted by code point with nulls last, and returns their
    weights. The total budget is ``budget_share`` times the corpus size. Each target is capped at
    ``max_repeats`` times the size of its source, and the excess is redistributed to the other
    sources by weight. ``measure`` returns a text's token count.

    A null source is treated as a separate source. Documents without tokens are repeated with their
    source but never sampled to fill a budget. Duplicate rows count as separate documents, and empty
    input returns no rows. Texts are never split, so a source dominated by one very long text can
    miss its target by half that text's length.
    """

    weigh: WeightFunction
    budget_share: float = 1.0
    max_repeats: int = 3
    measure: Callable[[Column], Column] = word_count
    seed: int = 0
    cell_rows: int = 1_000

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``size``, ``source_size``, ``target`` and ``repeats``."""
        sized = materialize(self._sized(documents, F.col("doc_id")))
        planned = self._with_repeats(sized)
        return planned.select("doc_id", "size", "source_size", "target", "repeats")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents``, each repeated as many times as the mixture requires.

        Only the sampling hashes (``draw``) are ranked. Each document is then compared with the
        cutoff for its source and length, so text is not shuffled if the cutoffs can be broadcast.
        """
        planned = self._with_repeats(materialize(self._sized(documents)))
        cutoffs = broadcast_if_small(_compute_cutoffs(planned))
        full_rows = self._sized(documents, F.struct("*").alias("document"))
        full_rows = full_rows.join(cutoffs, ["source", "size"], "left")
        sort_key = F.struct(self._cell().alias("cell"), "draw")
        is_sampled = sort_key <= F.col("last.turn")
        needs_tiebreak = F.col("last.picked") < F.col("last.rows")
        if cutoffs.filter(needs_tiebreak).isEmpty():
            return _replicate_by_epoch(full_rows, is_sampled)

        # Duplicate rows share a hash and may straddle the cutoff. Number only those to break ties.
        is_tied = (needs_tiebreak & (sort_key == F.col("last.turn"))).eqNullSafe(True)
        tied = _replicate_by_epoch(
            _add_row_numbers(full_rows.filter(is_tied)),
            F.col("number") <= F.col("last.picked"),
        )
        return _replicate_by_epoch(full_rows.filter(~is_tied), is_sampled).union(tied)

    def _sized(self, documents: DataFrame, *extra_columns: Column) -> DataFrame:
        return documents.select(
            *extra_columns,
            # Wrap the name in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("name")).alias("source"),
            self.measure(F.col("text")).alias("size"),
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw"),
        )

    def _quotas(self, sized: DataFrame) -> DataFrame:
        """Compute the ``quota`` of documents that get an extra repeat, per source and length."""
        length_counts = materialize(sized.groupBy("source", "size").count())
        targets = F.broadcast(self._targets(length_counts))
        seed = self.seed

        def assign_quotas(group: pa.Table) -> pa.Table:
            group = group.sort_by("size")
            sizes = group["size"].to_numpy()
            counts = group["count"].to_numpy()
            quotas = fit_budget(sizes, counts, group["rest"][0].as_py(), seed)
            return group.append_column("quota", pa.array(quotas))

        with_targets = length_counts.join(targets, "source")
        schema = with_targets.withColumn("quota", F.lit(None).cast("long")).schema
        return broadcast_if_small(
            with_targets.groupBy("source").applyInArrow(assign_quotas, schema)
        )

    def _targets(self, length_counts: DataFrame) -> DataFrame:
        """Compute each source's target as full ``epochs`` plus a remainder in tokens, ``rest``."""
        totals = length_counts.groupBy("source.name").agg(
            F.sum(F.col("size") * F.col("count"))
        )
        size_by_source = dict(collect_at_most(totals, MAX_SOURCES, "sources"))
        names = sorted(size_by_source, key=lambda name: (name is None, name))
        sizes = [size_by_source[name] for name in names]
        budget = Fraction(self.budget_share) * sum(sizes)
        targets = allocate_budget(
            budget, self.weigh(names), [self.max_repeats * n for n in sizes]
        )
        rows = [
            ((name,), size, float(target), *divmod(round(target), max(size, 1)))
            for name, size, target in zip(names, sizes, targets)
        ]
        return length_counts.sparkSession.createDataFrame(rows, _TARGETS_SCHEMA)

    def _cell(self) -> Column:
        """Return a hash bucket, so frequent lengths are ranked in cells of about ``cell_rows`` rows."""
        return F.pmod("draw", F.ceil(F.col("count") / self.cell_rows))

    def _with_repeats(self, sized: DataFrame) -> DataFrame:
        """Add ``repeats``, filling each source and length's quota in ``cell``, ``draw`` order."""
        length_keys = ["source", "size"]
        cell_keys = ["source", "size", "cell"]
        bucketed = sized.join(self._quotas(sized), length_keys).withColumn(
            "cell", self._cell()
        )
        cell_sizes = (
            bucketed.filter(F.col("count") > self.cell_rows).groupBy(*cell_keys).count()
        )
        offset = F.sum("count").over(
            Window.partitionBy(*length_keys).orderBy("cell")
        ) - F.col("count")
        offsets = broadcast_if_small(
            cell_sizes.select(*cell_keys, offset.alias("before"))
        )

        rank_in_cell = F.row_number().over(
            Window.partitionBy(*cell_keys).orderBy("draw")
        )
        is_sampled = rank_in_cell + F.coalesce("before", F.lit(0)) <= F.col("quota")
        repeats = F.col("epochs") + is_sampled.cast("int")
        return bucketed.join(offsets, cell_keys, "left").withColumn("repeats", repeats)


def _compute_cutoffs(planned: DataFrame) -> DataFrame:
    """Return the ``count``, ``epochs`` and sampling cutoff ``last`` for each source and length.

    ``last`` holds the highest sampled sort key (``turn``), the number of ``rows`` with that key,
    and how many of them were sampled (``picked``). It is null if nothing was sampled.
    """
    group_keys = ["source", "size", "count", "epochs"]
    sort_key_counts = planned.groupBy(*group_keys, "cell", "draw").agg(
        F.count_if(F.col("repeats") > F.col("epochs")).alias("picked"),
        F.count("*").alias("rows"),
    )
    sort_key = F.struct("cell", "draw").alias("turn")
    cutoff = F.max(F.when(F.col("picked") > 0, F.struct(sort_key, "picked", "rows")))
    return sort_key_counts.groupBy(*group_keys).agg(cutoff.alias("last"))


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based row ``number`` within each source and length, using per-partition offsets.

    This avoids skew: no task receives more copies of a row than one input partition contained.
    """
    df = materialize(df.withColumn("part", F.spark_partition_id()))
    length_keys = ["source", "size"]
    partition_keys = ["source", "size", "part"]
    partition_counts = df.groupBy(*partition_keys).agg(F.count("*").alias("rows"))
    offset = F.sum("rows").over(
        Window.partitionBy(*length_keys).orderBy("part")
    ) - F.col("rows")
    offsets = broadcast_if_small(
        partition_counts.select(*partition_keys, offset.alias("before"))
    )
    rank_in_partition = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(F.to_json("document"))
    )
    return df.join(offsets, partition_keys).withColumn(
        "number", F.col("before") + rank_in_partition
    )


def _replicate_by_epoch(df: DataFrame, is_sampled: Column) -> DataFrame:
    """Emit each ``document`` once per epoch, plus one extra copy if it is sampled."""
    with_repeats = df.withColumn(
        "repeats", F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return with_repeats.select("document", copies).select("document.*")


def allocate_budget(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap to the other sources."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs one weight, and none may be negative")
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    allocations = [Fraction(0)] * len(caps)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: caps[index] / positive_weights[index]
    ):
        allocations[index] = min(
            Fraction(caps[index]), budget * positive_weights[index] / remaining_weight
        )
        budget -= allocations[index]
        remaining_weight -= positive_weights[index]
    return allocations
