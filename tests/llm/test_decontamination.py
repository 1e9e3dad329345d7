"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import replace_words, make_dataframe, generate_text
from tilltrip.llm import decontamination
from tilltrip.llm.decontamination import Decontaminator
from tilltrip.llm.simhash import bit_mask, simhash

INSTRUCTION = "choose the best answer to the following question"
BENCHMARK_ITEMS = [generate_text(n, 12 + 9 * n) for n in range(6)]
BENCHMARK_ITEMS += [f"{INSTRUCTION} {generate_text(n, 9)}" for n in (7, 8, 9)]
BENCHMARK_ITEMS += [
    " ".join([generate_text(10, 4)] * 9),
    f"{INSTRUCTION} " * 3 + generate_text(11, 6),
]
CHINESE_QUESTION = "如果一列火车每小时行驶六十公里，那么它从北京到上海一共需要多少个小时才能到达终点站？"
BENCHMARK_ITEMS += ["Who wrote Don Quixote?", generate_text(12, 3), CHINESE_QUESTION]


def split(text):
    return re.findall(r"[一-鿿]|[^\W一-鿿]+", text.lower())


def count_shingles(words, item):
    return Counter(zip(*(words[offset:] for offset in range(min(len(item), 5)))))


def brute_force_matches(texts):
    items = [split(item) for item in BENCHMARK_ITEMS]
    item_freq = Counter(
        shingle for item in items for shingle in count_shingles(item, item)
    )

    def weighted_jaccard(item_shingles, window_shingles):
        def total_weight(counts):
            return sum(
                n / (1 + math.log(item_freq[s] if s in item_shingles else 1))
                for s, n in counts.items()
            )

        return round(
            total_weight(item_shingles & window_shingles)
            / total_weight(item_shingles | window_shingles),
            9,
        )

    for doc_id, words in enumerate(map(split, texts)):
        for item_id, item in enumerate(items):
            starts, item_shingles = range(
                max(len(words) - len(item), 0) + 1
            ), count_shingles(item, item)
            windows = (words[n : n + len(item)] for n in starts)
            similarities = [
                weighted_jaccard(item_shingles, count_shingles(window, item))
                for window in windows
            ]
            if max(similarities) >= 0.75:
                yield doc_id, item_id, max(similarities), int(np.argmax(similarities))


def test_simhash_equals_bitwise_majority_vote(spark):
    rng = np.random.default_rng(0)
    sizes = (0, 1, 2, 13, 14, 253, 254, 65_533, 65_534)
    arrays = [rng.integers(-(2**63), 2**63 - 1, n) for n in sizes] + [
        np.full(n, -1) for n in sizes
    ]
    df = spark.createDataFrame(
        [(hashes.tolist(),) for hashes in arrays], "hashes array<long>"
    )
    for hashes, (fingerprint,) in zip(arrays, df.select(simhash("hashes")).collect()):
        assert fingerprint == bit_mask(
            n for n in range(64) if 2 * (hashes >> n & 1).sum() > len(hashes)
        )


@pytest.mark.parametrize("broadcast_rows", [20, 500_000])
def test_finds_best_window_per_item_meeting_similarity_threshold(
    spark, monkeypatch, native_only, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    texts = [generate_text(99, 200), INSTRUCTION, " ".join(BENCHMARK_ITEMS[:3])]
    for n, item in enumerate(BENCHMARK_ITEMS * 8):
        words = replace_words(item, *rng.sample(range(60), n % 3)).split()
        passage = words[rng.randint(0, 2) : len(words) - rng.randint(0, 2)]
        texts.append(
            " ".join(
                [
                    generate_text(n + 100, n % 4 * 9),
                    *passage,
                    generate_text(n, n % 5, "east"),
                ]
            )
        )
    texts += [
        f"{generate_text(1, 5)} {' '.join(BENCHMARK_ITEMS[-3:])}",
        CHINESE_QUESTION.replace("如", "若"),
        CHINESE_QUESTION[9:],
    ]
    matches_df = Decontaminator().matches(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(BENCHMARK_ITEMS), "benchmark"),
    )
    expected = list(brute_force_matches(texts))
    assert 20 < len(expected) < len(texts) - 10
    assert {item_id for _, item_id, _, _ in expected} == {*range(len(BENCHMARK_ITEMS))}
    assert_rows_equal(
        matches_df.select("row.doc_id", "item_id", "similarity", "start_word"), expected
    )
    native_only(matches_df)


def test_matches_short_and_unsegmented_items_but_tiny_items_only_as_whole_documents(
    spark,
):
    items = [
        "Who wrote Don Quixote?",
        CHINESE_QUESTION,
        "กรุงเทพอยู่ในประเทศใด",
        "Yes",
        "New York",
    ]
    texts = [
        "Quiz: who wrote 'Don Quixote'? Cervantes.",
        f"第3题{CHINESE_QUESTION}请回答",
        f"ถาม{items[2]}ตอบ",
    ]
    texts += [
        "YES!",
        "new york",
        "Yes, in New York",
        "Who wrote it?",
        "从北京到上海的火车",
    ]
    matches_df = Decontaminator().matches(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(items), "benchmark"),
    )
    assert_rows_equal(
        matches_df.select("row.doc_id", "item_id", "similarity"),
        [(n, n, 1.0) for n in range(5)],
    )


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4), (9, 4)])
def test_blocking_finds_each_fingerprint_within_hamming_radius_once(
    spark, radius, blocks
):
    rng = random.Random(radius)
    # The SimHash of a single hash equals that hash.
    distances = [(n, n % (radius + 3)) for n in range(1500)]
    windows = [
        (n, 0, 1, [bit_mask(rng.sample(range(64), distance))])
        for n, distance in distances
    ]
    candidates_df = Decontaminator(radius=radius, blocks=blocks)._candidates(
        spark.createDataFrame(
            windows, "row long, start int, size int, hashes array<long>"
        ),
        spark.createDataFrame(
            [(7, 1, 0), (8, 2, 0)], "item long, size int, fingerprint long"
        ),
    )
    assert_rows_equal(
        candidates_df.select("row", "item"),
        [(n, 7) for n, distance in distances if distance <= radius],
    )


def test_handles_case_punctuation_and_edge_case_rows(spark):
    uppercase_text = ", ".join(BENCHMARK_ITEMS[1].upper().split())
    long_text = generate_text(50, 40_000) + "\n" + BENCHMARK_ITEMS[0]
    rows = [
        (1, uppercase_text),
        (1, uppercase_text),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[0]),
    ]
    rows += [(2, None), (3, ""), (4, long_text)]
    items = [
        (8, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (6, None),
        (7, "?"),
    ]
    documents_df = make_dataframe(spark, rows)
    benchmark_df = make_dataframe(spark, items, "benchmark")
    clean_rows = [(doc_id, False, 0, None, None, None) for doc_id in (1, 2, 3)]
    contaminated_rows = [(1, True, 1, None, 1.0, 0)] * 2
    contaminated_rows += [(None, True, 1, 5, 1.0, 0), (4, True, 1, 5, 1.0, 40_000)]
    assert_rows_equal(
        Decontaminator().report(documents_df, benchmark_df),
        clean_rows + contaminated_rows,
    )
    clean_df = Decontaminator().drop(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "clean"), (2, None), (3, "")]
    )
