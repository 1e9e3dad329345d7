"""Test bitmap-based frequent itemset mining against a brute-force count."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tilltrip.operators import basket_bitmaps, itemsets


def test_counts_frequent_itemsets_in_blocks_without_exploding_visits(
    spark, monkeypatch
):
    monkeypatch.setattr(
        itemsets, "_grow", lambda _: pytest.fail("Visits were expanded")
    )
    monkeypatch.setattr(basket_bitmaps, "BLOCK_VISITS", 130)
    rng = random.Random(0)
    baskets = [
        rng.sample(range(-2, 6), rng.randrange(8)) + [100 + n] for n in range(600)
    ] + [[]]
    counts = Counter(
        itemset
        for basket in baskets
        for k in range(2, 9)
        for itemset in combinations(sorted(basket), k)
    )
    df = spark.createDataFrame(
        [(basket,) for basket in baskets], "bought array<int>"
    ).coalesce(2)
    expected = [
        (list(itemset), len(itemset), n, n / 601)
        for itemset, n in counts.items()
        if n >= 38
    ]
    assert max(size for _, size, _, _ in expected) >= 5
    assert_rows_equal(itemsets.mine_frequent_itemsets(df, min_visits=38), expected)
