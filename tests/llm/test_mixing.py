"""Test mixture targets against hand-computed values and budget fitting against brute force."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_dataframe, write_corpus
from tilltrip.llm.knapsack import fit_budget
from tilltrip.llm.mixing import Mixture, cyclic_weights, allocate_budget
from tilltrip.llm.tables import read_corpus_table

MIXTURE = Mixture(cyclic_weights(5, 2, 1), cell_rows=20)


def test_allocate_budget_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_budget(Fraction(100), [5, 2, 1, 0], [6, 30, 300, 9]) == [
        6,
        30,
        64,
        0,
    ]
    assert allocate_budget(Fraction(80), [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    with pytest.raises(ValueError, match="negative"):
        allocate_budget(Fraction(1), [-1], [1])


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 7), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_finds_closest_achievable_total(counts_by_size, data):
    sizes, counts = map(np.array, zip(*counts_by_size.items()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    quotas = fit_budget(sizes, counts, budget)
    totals = np.array(list(product(*(range(count + 1) for count in counts)))) @ sizes
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert abs(quotas @ sizes - budget) == np.abs(totals - budget).min()


def brute_force_closest_total(sizes, counts, budget):
    """Return the achievable total closest to the budget, using a bitset subset-sum over all documents."""
    reachable = 1
    for size in np.repeat(sizes, counts).tolist():
        reachable |= reachable << size
    candidates = (budget + sign * gap for gap in range(budget + 1) for sign in (-1, 1))
    return next(total for total in candidates if reachable >> total & 1)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.dictionaries(
        st.integers(500, 2_000), st.integers(1, 400), min_size=1, max_size=4
    ),
    st.floats(0, 1),
    st.integers(0, 9),
)
def test_fit_budget_matches_full_knapsack_for_large_budgets(
    counts_by_size, budget_share, seed
):
    sizes, counts = map(np.array, zip(*counts_by_size.items()))
    budget = int(sizes @ counts * budget_share)
    quotas = fit_budget(sizes, counts, budget, seed)
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert quotas @ sizes == brute_force_closest_total(sizes, counts, budget)


@pytest.mark.parametrize("budget", [60_000, 200_000, 200_200, 200_600, 700_699])
def test_fit_budget_swaps_documents_when_only_another_combination_fits(budget):
    sizes = np.array([1_000, 1_001])
    counts = np.array([500, 500])
    assert fit_budget(sizes, counts, budget) @ sizes == brute_force_closest_total(
        sizes, counts, budget
    )


def test_fit_budget_handles_unreachable_budget_without_full_dp_table():
    sizes = np.array([2_048, 4_096, 7])
    counts = np.array([10**9, 10**9, 1])
    assert fit_budget(sizes, counts, 2_048 * 10**9 + 900) @ sizes == 2_048 * 10**9 + 7


def test_fit_budget_meets_huge_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 20_000)
    counts = np.full(19_999, 1_000_000)
    budget = int(sizes @ counts) * 3 // 10 + 7
    quotas = fit_budget(sizes, counts, budget)
    assert quotas @ sizes == budget
    assert np.median(quotas) == pytest.approx(300_000, abs=2)


def test_each_source_meets_target_and_output_matches_plan(spark):
    # Sorted by code point, the sources are B, a, é and null, so their weights are 5, 2, 1 and 5.
    rows = [(n, "one\ttwo\n three still", None, "a") for n in range(300)]
    rows += [(300 + n, "w " * (n + 1), None, "é") for n in range(20)]
    rows += [
        (400, "w " * 10, None, "B"),
        (401, None, None, "B"),
        *[(402, "w " * 40)] * 2,
    ]
    documents = make_dataframe(spark, rows)
    plan = MIXTURE.plan(documents).collect()

    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source_size, row.target] += row.size * row.repeats
    assert sampled_sizes == {
        (10, 30): 30,
        (80, 240): 240,
        (900, 620): 621,
        (210, 310): 310,
    }
    assert len(plan) == len(rows) and max(row.repeats for row in plan) == 3

    mixed_df = MIXTURE.apply(documents.repartition(5))
    assert mixed_df.dtypes == documents.dtypes
    expected = Counter(row.doc_id for row in plan for _ in range(row.repeats))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert sorted(replace(MIXTURE, seed=1).plan(documents).collect()) != sorted(plan)


def test_mixing_does_not_shuffle_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, "two words") for n in range(100)]
    )
    mixed_df = replace(MIXTURE, budget_share=1.25).apply(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    repeats = Counter(row.doc_id for row in mixed_df.collect())
    assert Counter(repeats.values()) == {1: 75, 2: 25}
    assert (
        "partitioning" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quota_can_split_a_group_of_duplicate_rows(spark):
    rows = [(n % 3, "two words") for n in range(60)] + [(9, None)]
    mixed_df = replace(MIXTURE, budget_share=1.5).apply(make_dataframe(spark, rows))
    assert sorted(Counter(row.doc_id for row in mixed_df.collect()).values()) == [
        1,
        20,
        30,
        40,
    ]


def test_numbering_duplicate_rows_avoids_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = make_dataframe(session, [(1, "two words")] * 1_200, partitions=24)
    mixed_df = replace(MIXTURE, budget_share=1.25).apply(duplicates_df)
    partition_sizes = [
        size for _, size in mixed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_500 and max(partition_sizes) < 600


def test_long_document_is_fully_included_or_excluded(spark):
    documents = make_dataframe(spark, [(0, "w " * 100_000), (1, "w w w"), (2, "w")])
    for budget_share, expected_repeats in ((0.4, [0, 1, 1]), (0.6, [1, 0, 0])):
        plan = replace(MIXTURE, budget_share=budget_share).plan(documents)
        assert [row.repeats for row in sorted(plan.collect())] == expected_repeats
