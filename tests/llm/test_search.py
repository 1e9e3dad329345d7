"""Test top-k search with the threshold algorithm against brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe
from tilltrip.llm import search as search_module
from tilltrip.llm.search import quantize, threshold_search, top_inner_products


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def run_search(spark, queries, rows, k, **block_options):
    schema = "vec_id long, vector array<long>"
    dfs = (spark.createDataFrame(data, schema) for data in (queries, rows))
    return top_inner_products(*dfs, k, **block_options)


@settings(deadline=None, database=None)
@given(
    arrays(
        int,
        st.tuples(st.integers(5, 40), st.integers(1, 4)),
        elements=st.integers(-3, 3),
    )
)
def test_early_termination_is_exact_with_many_ties(matrix):
    ids = np.arange(len(matrix))[::-1]
    scores, neighbor_ids, _ = threshold_search(matrix, ids, matrix, ids, 3)
    rows = list(zip(ids, matrix))
    expected = [
        (vec_id, score) for _, _, vec_id, score in brute_force_top_k(rows, rows, 3)
    ]
    assert list(zip(neighbor_ids.ravel(), scores.ravel())) == expected


def test_early_termination_avoids_full_scan():
    matrix = np.random.default_rng(0).integers(-999, 999, (20_000, 2))
    ids = np.arange(20_000)
    _, _, num_scored = threshold_search(matrix[:50], ids[:50], matrix, ids, 5)
    assert num_scored.max() < 5_000


def test_merging_row_and_query_blocks_gives_exact_result(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-4, 5, (400, 6)).tolist()))
    rows += [(400 + n, rows[0][1]) for n in range(200)] + [
        rows[7],
        (600, [9]),
        (601, []),
    ]
    queries = rows[::25] + rows[-2:]
    invalid_rows = [(None, [9] * 6), (9, None)]
    actual = run_search(
        spark, queries, rows + invalid_rows, 5, block_rows=70, block_queries=8
    )
    assert_rows_equal(actual, brute_force_top_k(queries, rows, 5))


def test_lower_bound_from_other_blocks_terminates_search_earlier():
    matrix = np.random.default_rng(0).integers(-999, 999, (5_000, 3))
    ids = np.arange(5_000)
    scores, neighbor_ids, num_scored = threshold_search(
        matrix[:50], ids[:50], matrix, ids, 200
    )
    lower_bounds = scores[:, 1]
    pruned_scores, pruned_ids, pruned_num_scored = threshold_search(
        matrix[:50], ids[:50], matrix, ids, 200, lower_bounds
    )
    meets_bound = scores >= lower_bounds[:, None]
    assert ((pruned_scores >= lower_bounds[:, None]) == meets_bound).all()
    assert (pruned_ids == neighbor_ids)[
        meets_bound
    ].all() and pruned_num_scored.sum() < num_scored.sum() * 0.8


def test_prunes_low_norm_blocks_without_changing_result(spark, monkeypatch):
    rng = np.random.default_rng(2)
    visit_counts = []
    original_visits = search_module._visits
    matrix = rng.normal(size=(1_000, 8)) * rng.lognormal(4, 1, (1_000, 1))
    rows = list(enumerate(matrix.astype(int).tolist()))

    def visits_spy(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(search_module, "_visits", visits_spy)
    assert_rows_equal(
        run_search(spark, rows[::50], rows, 5, block_rows=20),
        brute_force_top_k(rows[::50], rows, 5),
    )
    assert visit_counts[0] == 20 < sum(visit_counts) < 20 * 50 / 5


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_rows(spark):
    rows = [(0, [2**30 + 1, 1]), (1, [2**30 + 1, 1]), (2, [2**30 + 1, 2])]
    assert_rows_equal(
        run_search(spark, rows[:1], rows, 5), brute_force_top_k(rows[:1], rows, 5)
    )
    with pytest.raises(ValueError, match="at least 1"):
        run_search(spark, rows, rows, 0)


def test_quantize_returns_null_for_null_or_non_finite_components(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")], []]
    df = make_dataframe(spark, enumerate(vectors), "embeddings")
    quantized = sorted(df.select("vec_id", quantize(F.col("embedding"), 256)).collect())
    assert [vector for _, vector in quantized] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]
