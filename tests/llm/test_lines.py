"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from functools import cache

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.conftest import get_test_data_dir
from tests.llm.corpus import (
    assert_native_plan,
    components,
    replace_words,
    make_dataframe,
    generate_text,
)
from tilltrip.llm.block_join import BlockJoin, build_key_masks
from tilltrip.llm.edit_search import find_cross_component_candidates
from tilltrip.llm.equivalent_sql import SIMILAR_LINES
from tilltrip.llm.jobs import fuzzy_line_dedup
from tilltrip.llm.line_prints import (
    LINE_KEY_COLUMNS,
    FINGERPRINT_COLUMNS,
    normalize_line,
)
from tilltrip.llm.lines import LineDeduplicator, is_edit_similar, texts_similar
from tilltrip.llm.simhash import bit_mask, hash_words, simhash, with_simhashes
from tilltrip.llm.tables import read_documents
from tilltrip.sources.tables import get_table_path


@cache
def is_similar(one, other):
    max_edits = 15 * max(len(one), len(other)) // 100
    if abs(len(one) - len(other)) > max_edits:
        return False
    other_chars = np.array(list(other))
    offsets = np.arange(len(other) + 1)
    distances = offsets
    for char in one:
        costs = np.minimum(distances[1:] + 1, distances[:-1] + (other_chars != char))
        distances = (
            np.minimum.accumulate(np.append(distances[0] + 1, costs) - offsets)
            + offsets
        )
        if distances.min() > max_edits:
            return False
    return distances[-1] <= max_edits


def compute_fingerprints(spark, lines, feature_fn):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    df = df.withColumn("hashes", hash_words(feature_fn(F.split("line", " "))))
    return [
        fingerprint % 2**64 for (fingerprint,) in df.select(simhash("hashes")).collect()
    ]


def test_aggregate_simhash_matches_column_expression(spark):
    sizes_df = spark.createDataFrame(
        [(n,) for n in (1, 2, 2, 127, 128, 252, 253)], "size int"
    )
    distinct_words = F.sequence(F.lit(1), "size").cast("array<string>")
    repeated_words = (F.array_repeat(F.lit(letter), "size") for letter in "abc")
    df = sizes_df.select(
        F.explode(F.array(distinct_words, *repeated_words)).alias("words")
    )
    df = df.withColumn("once", hash_words(F.col("words")))
    df = df.withColumn("twice", hash_words(F.col("once")))
    df = df.select(
        "words", simhash("once").alias("once"), simhash("twice").alias("twice")
    )
    result = with_simhashes(df, "words", ["first", "second"]).collect()
    assert len(result) == 28 and all(row[:2] == row[2:] for row in result)


def test_simhash_uses_all_features_of_large_arrays(spark):
    ranges_df = spark.createDataFrame(
        [(0, 40_000), (900, 41_000), (1, 900)], "first int, last int"
    )
    df = ranges_df.select("first", F.sequence("first", "last").alias("features"))
    fingerprints = dict(with_simhashes(df, "features", ["bits"]).collect())
    near_distance, far_distance = (
        ((fingerprints[0] ^ fingerprints[first]) % 2**64).bit_count()
        for first in (900, 1)
    )
    assert near_distance < 10 and far_distance > 20


def test_normalize_line_joins_words_with_single_spaces(spark):
    lines = [
        "A b",
        " a  b ",
        "a,b",
        "a ,b",
        "a, b.",
        "\ta\xa0-\r b",
        "😀a_b😀",
        "É\u0301 ٣",
        "- -",
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = [
        normalized
        for (normalized,) in df.select(normalize_line(F.col("line"))).collect()
    ]
    assert actual == [*["a b"] * 7, "é\u0301 ٣", ""]


@pytest.mark.parametrize("lines", [0, 10**7, 10**9, 10**12])
def test_key_masks_widen_with_corpus_size_and_preserve_recall(lines):
    rng = random.Random(0)
    masks = build_key_masks(4, lines)

    def estimate_recall(key_masks, distance):
        flip_masks = (bit_mask(rng.sample(range(64), distance)) for _ in range(1_000))
        return (
            sum(
                any(not flip_mask & key_mask for key_mask in key_masks)
                for flip_mask in flip_masks
            )
            / 1_000
        )

    assert min((mask % 2**64).bit_count() for mask in masks) > np.log2(lines + 1) - 12
    assert estimate_recall(masks, 4) == 1
    assert estimate_recall(masks, 8) > estimate_recall(build_key_masks(4, 0), 8) - 0.05


def test_block_join_finds_all_pairs_within_radius_with_skewed_keys(spark, native_only):
    rng, rows = random.Random(0), []
    for group in [0] * 150 + [*range(1, 40)] * 3:
        centers = random.Random(group).choices(range(2**52), k=3)
        fingerprints = [
            center ^ bit_mask(rng.sample(range(64), 2)) for center in centers
        ]
        component = rng.choice([None, 5, 5, 5, 6])
        rows.append(
            (rng.randint(70, 95), len(rows), group, 0, component, *fingerprints)
        )
    lines_df = spark.createDataFrame(
        rows, [*LINE_KEY_COLUMNS, "scale", "component", *FINGERPRINT_COLUMNS]
    )
    pairs_df = native_only(
        BlockJoin(build_key_masks(4, 0), 12, 0.85, tile_lines=16).pairs(lines_df)
    )
    expected = [
        (left[1], right[1])
        for left in rows
        for right in rows
        if left > right
        and left[2] == right[2]
        and left[0] - right[0] <= 15 * left[0] // 100
        if left[4] is None or left[4] != right[4]
    ]
    assert_rows_equal(pairs_df.select("node.hash", "parent.hash"), expected)


def test_near_duplicate_recall_is_at_least_90_percent_without_false_positives(
    spark, medium_dir
):
    def count_removed_lines(**options):
        result = LineDeduplicator(**options).apply(read_documents(spark, medium_dir))
        return np.array(sorted(result.select("doc_id", "n_removed").collect()))[:, 1]

    lines_df = read_documents(spark, medium_dir).select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    non_empty_df = lines_df.select(normalize_line(F.col("line")).alias("line")).filter(
        "line != ''"
    )
    num_exact_duplicates = non_empty_df.count() - non_empty_df.distinct().count()
    approximate = count_removed_lines()
    exhaustive = count_removed_lines(exhaustive=True)
    assert (
        approximate <= exhaustive
    ).all() and exhaustive.sum() - num_exact_duplicates > 200
    assert approximate.sum() - num_exact_duplicates >= 0.9 * (
        exhaustive.sum() - num_exact_duplicates
    )


def test_deduplicates_at_least_90_percent_of_similar_pairs_in_largest_sample(spark):
    data_dir = get_test_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{get_table_path(data_dir, 'documents')}'"
        )
        pairs = connection.sql(SIMILAR_LINES).fetchall()
    lines_df = fuzzy_line_dedup(spark, data_dir).select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    retained_lines = {
        line for (line,) in lines_df.select(normalize_line(F.col("line"))).collect()
    }
    assert len(pairs) > 1_000
    assert sum(retained_lines.issuperset(pair) for pair in pairs) <= 0.1 * len(pairs)


def test_detects_typos_across_line_lengths_and_in_scripts_without_spaces(spark):
    # The misspelled lines are synthetic test data.
    rng, texts = random.Random(0), []
    for n, length in enumerate([25, 60, 101, 300, 1_001, 3_000] * 20):
        line = generate_text(n, length)[:length].strip()
        if n % 5 == 0:
            line = "".join(
                rng.choices([*map(chr, range(0x4E00, 0x4F00)), *"，" * 25], k=length)
            )
        deleted_positions = rng.sample(range(len(line)), length // 100 + 1)
        texts.append(
            line
            + "\n"
            + "".join(char for n, char in enumerate(line) if n not in deleted_positions)
        )
    result = LineDeduplicator().apply(make_dataframe(spark, enumerate(texts))).collect()
    assert all(
        row.text.split("\n")[0] == texts[row.doc_id].split("\n")[0] for row in result
    )
    assert sum(row.n_removed for row in result) >= 0.9 * len(texts)


def test_keeps_first_line_of_each_group_with_skewed_buckets(spark):
    rng, base = random.Random(0), generate_text(0, 61)
    lines = [
        replace_words(base, *rng.sample(range(61), rng.randint(1, 2)), mark=n)
        for n in range(300)
    ]
    for seed in range(1, 60):
        # Reordering the words preserves the fingerprint, but the result is not a duplicate.
        line = generate_text(seed, 45)
        lines += [line, replace_words(line, seed % 45), " ".join(sorted(line.split()))]
    lines += [lines[-1]] * 200
    rng.shuffle(lines)

    groups = components(range(len(lines)), lambda a, b: is_similar(lines[a], lines[b]))
    assert len(set(groups.values())) == 1 + 2 * 59
    doc_line_ids = [
        range(start, min(start + 4, len(lines))) for start in range(0, len(lines), 4)
    ]
    retained_by_doc = [
        [lines[n] for n in line_ids if groups[n] == n] for line_ids in doc_line_ids
    ]
    texts = ["\n".join(lines[n] for n in line_ids) for line_ids in doc_line_ids]
    assert_rows_equal(
        LineDeduplicator(tile_lines=16).apply(make_dataframe(spark, enumerate(texts))),
        [
            (doc_id, "\n".join(retained), len(line_ids), len(line_ids) - len(retained))
            for doc_id, (line_ids, retained) in enumerate(
                zip(doc_line_ids, retained_by_doc)
            )
        ],
    )


def test_finds_pairs_at_threshold_regardless_of_edit_position(spark):
    # The corrupted lines are synthetic test data.
    rows, expected = [], []
    for length in (1, 2, 7, 13, 20, 32, 33, 70, 256, 257, 300, 512, 513, 1100):
        line = generate_text(length, length, "east")[:length]
        rows.append((len(rows), line, "plain"))
        for num_edits in (15 * length // 100, 15 * length // 100 + 1):
            edit_positions = {n * length // num_edits for n in range(num_edits)}
            variants = [line[num_edits:], line[: length - num_edits]]
            variants.append(line[num_edits // 2 :] + "x" * (num_edits - num_edits // 2))
            for replacement in ("", "𐐨"):
                variants.append(
                    "".join(
                        replacement if n in edit_positions else char
                        for n, char in enumerate(line)
                    )
                )
            for variant in filter(None, variants):
                rows.append((len(rows), variant, "damaged"))
    for line_id, text, component in rows:
        if component == "plain":
            match_ids = (
                n
                for n, candidate, kind in rows
                if kind == "damaged" and is_similar(text, candidate)
            )
            expected += [
                (min(line_id, match_id), max(line_id, match_id))
                for match_id in match_ids
            ]
    assert len(expected) >= 5 * 14
    lines_df = spark.createDataFrame(rows, "line long, text string, component string")
    pairs_df = find_cross_component_candidates(lines_df, 0.85)
    assert_rows_equal(
        pairs_df.select(F.least("line", "other"), F.greatest("line", "other")), expected
    )
    assert_native_plan(pairs_df)


def test_exhaustive_matching_is_independent_of_fingerprint_features(spark):
    originals = [
        " ".join([generate_text(n, 3)] * 9 + [generate_text(n + 100, 8)])
        for n in range(20)
    ]
    lines = originals + [replace_words(line, 30) for line in originals]
    match_counts = []
    for feature_fn in (lambda words: words, F.array_distinct):
        fingerprints = compute_fingerprints(spark, lines, feature_fn)
        match_counts.append(
            sum(
                (left ^ right).bit_count() <= 3
                for left, right in zip(fingerprints, fingerprints[20:])
            )
        )
    assert match_counts[0] > 15 and match_counts[1] < 5
    assert_rows_equal(
        LineDeduplicator(exhaustive=True).apply(
            make_dataframe(spark, enumerate(lines))
        ),
        [(n, line, 1, 0) if n < 20 else (n, "", 1, 1) for n, line in enumerate(lines)],
    )


def test_handles_normalization_long_lines_and_edge_case_rows(spark, native_only):
    long_line = generate_text(0, 30_001)
    rows = [
        (2, "All rights reserved.\n\n---\nOwn\nown!\n---"),
        (1, "ALL RIGHTS -- reserved\r\n"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, long_line),
        (6, "new " + replace_words(long_line, 9) + "\nkept"),
    ]
    rows += [(7, "twin\ntwin")] * 2 + [(None, "no id"), (8, "No id")]
    result = LineDeduplicator().apply(make_dataframe(spark, rows))
    expected = [
        (2, "\n---\nOwn\n---", 6, 2),
        (*rows[1], 2, 0),
        (3, None, 0, 0),
        (4, "", 1, 0),
    ]
    expected += [(5, long_line, 1, 0), (6, "kept", 2, 1), *[(7, "twin", 2, 1)] * 2]
    assert_rows_equal(result, [*expected, (None, "no id", 1, 0), (8, "", 1, 1)])
    native_only(result)


def test_chunked_comparison_matches_full_edit_distance(spark):
    rng, pairs = random.Random(1), []
    for seed in range(150):
        left = generate_text(seed, rng.randint(1, 70)).split()
        right = [
            word for word in left for _ in range(rng.choices([0, 1, 2], [1, 10, 1])[0])
        ]
        pairs.append((left, right or ["x"]))
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    result = df.select(is_edit_similar(F.col("one"), F.col("other"), 0.85))
    actual = [is_match for (is_match,) in result.collect()]
    assert actual == [
        is_similar(" ".join(left), " ".join(right)) for left, right in pairs
    ]
    assert 30 < sum(actual) < 120


def test_ignore_numbers_deduplicates_lines_differing_only_in_numbers(spark):
    rows = [(1, "Page 1 of 12\nChapter 7"), (2, "page 10 of 9\nVerse 7"), (3, None)]
    result = LineDeduplicator(ignore_numbers=True).apply(make_dataframe(spark, rows))
    assert_rows_equal(result, [(*rows[0], 2, 0), (2, "Verse 7", 2, 1), (3, None, 0, 0)])


def test_false_positive_candidates_are_not_checkpointed_pairwise(spark, monkeypatch):
    # Permutations of the same words have similar fingerprints, but are not duplicates.
    rng = random.Random(0)
    words = generate_text(0, 45).split()
    lines = [" ".join(rng.sample(words, len(words))) for _ in range(150)]
    lines += [replace_words(line, 5, 40) for line in lines[:30]]
    dataframe_cls = type(spark.range(0))
    checkpoint_row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        df = original_checkpoint(df)
        checkpoint_row_counts.append(df.count())
        return df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    assert_rows_equal(
        LineDeduplicator(tile_lines=32).apply(make_dataframe(spark, enumerate(lines))),
        [(n, line, 1, 0) if n < 150 else (n, "", 1, 1) for n, line in enumerate(lines)],
    )
    assert max(checkpoint_row_counts) <= 15 * len(lines)


def test_trimming_common_prefix_and_suffix_matches_full_edit_distance(spark):
    rng, pairs = random.Random(2), [("a", "a"), ("a", "b"), ("ééééééè", "ééééééé")]
    pairs += [("ab𐐨" * 20, "ab𐐨" * repeats) for repeats in (16, 17, 23, 24)]
    for seed in range(200):
        text = generate_text(
            seed, rng.choice([3, 20, 150, 400]), rng.choice(["north", "east"])
        )
        start, stop = sorted(rng.sample(range(len(text) + 1), 2))
        num_edits = min(stop - start, 15 * len(text) // 100 + rng.randint(0, 1))
        edit_positions, replacement = set(
            rng.sample(range(start, stop), num_edits)
        ), rng.choice(["", "𐐨"])
        pairs.append(
            (
                text,
                "".join(
                    replacement if n in edit_positions else char
                    for n, char in enumerate(text)
                ),
            )
        )
    df = spark.createDataFrame(pairs, "one string, other string")
    text_cols = F.col("one"), F.col("other")
    actual = df.select(
        texts_similar(*text_cols, 0.85), texts_similar(*text_cols[::-1], 0.85)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (is_similar(*pair),) * 2 for pair in pairs
    ]
    assert 50 < sum(row[0] for row in actual) < 170
