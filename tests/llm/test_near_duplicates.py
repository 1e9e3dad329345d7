"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    split_ascii_words,
    components,
    replace_words,
    make_dataframe,
    generate_text,
)
from tilltrip.llm import chosen_path
from tilltrip.llm.chosen_path import ChosenPathForest
from tilltrip.llm.links import reduce_to_star_edges
from tilltrip.llm.near_duplicates import NearDuplicateDetector
from tilltrip.llm.set_overlap import intersection_sizes
from tilltrip.llm.shingles import compute_minhash_sketches


def shingles(text):
    words = split_ascii_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_components(texts):
    shingle_sets = [*map(shingles, texts)]

    def is_near_duplicate(a, b):
        return shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b])

    component_ids = components(range(len(texts)), is_near_duplicate)
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in component_ids.items()
    ]


def test_handles_transitive_matches_short_texts_and_pairs_at_threshold(spark):
    words = generate_text(0, 400).split()
    texts = [" ".join(words[n : n + 100]) for n in range(300, -1, -10)]
    texts += [None, "", " \t\n", "", "One two", "one\tTWO ", "one two three"]
    texts += ["É", "é", "a b", "a b"]
    for seed in range(1, 120):
        # Sharing 30 of 40 shingles meets the Jaccard threshold; 29 does not.
        texts += [generate_text(seed, 44), generate_text(seed, 34 - seed % 2)]
    assert_rows_equal(
        NearDuplicateDetector().components(make_dataframe(spark, enumerate(texts))),
        brute_force_components(texts),
    )


def test_finds_all_matches_in_large_nodes_and_multi_block_groups(spark, monkeypatch):
    rng = random.Random(0)
    base = generate_text(0, 150)
    passage = generate_text(1, 60)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 7)), mark=n)
        for n in range(220)
    ]
    outliers = [
        replace_words(base, *rng.sample(range(150), 7), mark=f"stray{n}-")
        for n in range(12)
    ]
    texts += [*outliers, *(text + " end" for text in outliers), *[texts[5]] * 150]
    shared_prefix_texts = [f"{passage} {generate_text(n + 2, 45)}" for n in range(250)]
    texts += [
        *shared_prefix_texts,
        *(replace_words(text, 70, 90) for text in shared_prefix_texts[:40]),
    ]
    rng.shuffle(texts)

    descend_inputs = []
    original_descend = chosen_path._descend
    monkeypatch.setattr(
        chosen_path,
        "_descend",
        lambda *args: descend_inputs.append(args[0]) or original_descend(*args),
    )
    actual = NearDuplicateDetector(leaf_size=8, block_sets=12).components(
        make_dataframe(spark, enumerate(texts))
    )
    assert_rows_equal(actual, brute_force_components(texts))
    assert not descend_inputs[1].isEmpty()


def test_candidate_edge_count_is_linear_in_group_size(spark):
    base = generate_text(0, 300)
    forest = ChosenPathForest()
    documents = make_dataframe(
        spark, [(n, replace_words(base, n % 300, mark=n)) for n in range(1500)]
    )
    signatures = (
        compute_minhash_sketches(documents, 5, 0).select("doc_id", "signature").cache()
    )
    assert 1499 <= forest.candidate_edges(signatures).count() <= 1500 * forest.trees
    signatures.unpersist()


def test_drop_preserves_schema_and_keeps_one_copy_of_duplicate_rows(spark):
    text = generate_text(0, 90)
    rows = [
        (4, text, "x"),
        (4, text, "x"),
        (9, replace_words(text, 3)),
        (5, None),
        (6, None),
    ]
    rows += [(None, text), (7, "one text"), (7, "another text"), (4, "")]
    documents = make_dataframe(spark, [*rows, (9, None)])
    deduplicated_df = NearDuplicateDetector().drop(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(4, text), *rows[3:]])


def test_higher_recall_requires_more_trees():
    assert ChosenPathForest(recall=0.9).trees < ChosenPathForest().trees < 64
    assert ChosenPathForest(threshold=1).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest(recall=1)


@settings(deadline=None, database=None)
@given(arrays(bool, st.tuples(st.integers(1, 300), st.integers(1, 9))))
def test_intersection_sizes(membership):
    membership[0, 0] = True
    expected = np.triu(membership.astype(int) @ membership.T, 1)
    assert (
        intersection_sizes(*membership.nonzero(), len(membership)) == expected
    ).all()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_star_edges_preserve_connected_components(edges):
    star_edges = reduce_to_star_edges(
        np.arange(15), *np.array(edges, int).reshape(-1, 2).T
    ).to_pydict()
    expected = components(range(15), lambda a, b: (a, b) in edges or (b, a) in edges)
    assert dict(zip(*star_edges.values())) == {
        n: min_id for n, min_id in expected.items() if n != min_id
    }
