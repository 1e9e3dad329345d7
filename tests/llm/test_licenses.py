"""Test the containment join and license scan against brute-force block-template comparison."""

import random
from fractions import Fraction

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe, generate_text, write_corpus
from tilltrip.llm import jobs
from tilltrip.llm.containment import candidates, containment_join
from tilltrip.llm.license_templates import TEMPLATES, LicenseTemplate
from tilltrip.llm.licenses import LicenseScanner, stride, words_of

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "Text is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "It is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
    " Lesser General Public\n * License as published by the Free Software Foundation": "gpl,lgpl",
    "# Licensed under the Apache\n# License, Version 2.0": "apache-2.0",
    "Distributed under the MIT license.": "mit",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "All rights are reserved": "reserved",
    "Released under the usual license. Seats are reserved for all.": "",
}


def find_best_notices(text):
    words, best_by_label = words_of(text), {}
    for template in TEMPLATES:
        tokens, required, excluded = (set(words_of(field)) for field in template[1:])
        for start in range(0, len(words), stride(template)):
            block = set(words[start : start + 2 * stride(template)])
            containment = len(tokens & block) / len(tokens)
            if containment >= 0.8 and required <= block and not excluded & block:
                best_by_label[template.label] = max(
                    best_by_label.get(template.label, (0, 0)), (containment, -start)
                )
    return [
        (label, containment, -start)
        for label, (containment, start) in sorted(best_by_label.items())
    ]


def make_token_sets_df(spark, token_sets, id_col, tokens_col):
    return spark.createDataFrame(
        [*enumerate(token_sets)], f"{id_col} int, {tokens_col} array<int>"
    )


@pytest.mark.parametrize("threshold", ["1/10", "7/10", "1"])
def test_containment_join_returns_each_matching_pair_once(spark, threshold):
    rng, threshold = random.Random(0), Fraction(threshold)
    blocks = [sorted(rng.sample(range(16), rng.randint(0, 14))) for _ in range(300)]
    templates = [sorted(rng.sample(range(16), n % 11)) for n in range(40)]
    joined_df = containment_join(
        make_token_sets_df(spark, blocks, "block", "tokens"),
        make_token_sets_df(spark, templates, "template", "template_tokens"),
        threshold,
    )
    containment_scores = {
        (n, m): Fraction(len({*block} & {*template}), max(len(template), 1))
        for n, block in enumerate(blocks)
        for m, template in enumerate(templates)
    }
    expected = [
        (*pair, float(score))
        for pair, score in containment_scores.items()
        if score >= threshold
    ]
    assert_rows_equal(joined_df.select("block", "template", "containment"), expected)


def test_prefix_length_and_position_filters_prune_candidates(spark):
    fails_prefix = [6, 7, 8, 9, 10]
    fails_length = [4, 5, 6]
    fails_position = [1, 2, 3, 5, 6, 7]
    blocks_df = make_token_sets_df(
        spark,
        [fails_prefix, fails_length, fails_position, [5, 9, 10, 11]],
        "block",
        "tokens",
    )
    templates_df = make_token_sets_df(
        spark, [[4, 5, 6, 7, 8], [99]], "template", "template_tokens"
    )
    assert_rows_equal(
        candidates(blocks_df, templates_df, Fraction(4, 5)).select("block"), [(3,)]
    )
    with pytest.raises(ValueError, match="above 0"):
        containment_join(blocks_df, templates_df, Fraction(0))


def test_scanner_finds_all_notices_meeting_containment_threshold(spark, native_only):
    # The corrupted notices are synthetic test data.
    rng, texts = random.Random(0), []
    for n, template in enumerate(TEMPLATES * 6):
        corrupted_words = [
            word if rng.random() > n % 4 / 10 else "xx"
            for word in template.text.split()
        ]
        texts.append(
            " ".join(
                [generate_text(n, n % 70), *corrupted_words, generate_text(n, n % 9)]
            )
        )
    texts += ["\n".join(rng.sample(texts, 5)) for _ in range(20)]
    expected = [(n, find_best_notices(text)) for n, text in enumerate(texts)]
    assert 100 < sum(bool(notices) for _, notices in expected) < len(texts) - 30
    report_df = native_only(
        LicenseScanner().report(make_dataframe(spark, enumerate(texts)))
    )
    assert sorted(report_df.select("doc_id", "notices").collect()) == expected


def test_distinguishes_related_licenses_at_any_offset(spark, tmp_path):
    cases = [
        (generate_text(n, n), notice) for notice in NOTICES for n in range(0, 70, 3)
    ]
    texts = [f"{prefix}\n{notice}\n{generate_text(1, 40)}" for prefix, notice in cases]
    result_df = jobs.license_scan(
        spark, write_corpus(tmp_path, documents=[*enumerate(texts)])
    )
    expected = [(n, NOTICES[notice]) for n, (_, notice) in enumerate(cases)]
    assert_rows_equal(result_df.select("doc_id", "labels"), expected)


def test_reports_phrase_positions_in_edge_case_and_long_texts(spark, tmp_path):
    repeated_text = "é_CC-by cc\0BY, ALL\nrights reserved; all rights reservedé İ"
    long_text = f"{generate_text(0, 40_000)} general public license"
    rows = [
        (1, repeated_text),
        (1, repeated_text),
        (1, "cc"),
        (2, None),
        (3, ""),
        (None, long_text),
    ]
    rows.append((4, "Given under the MIT License"))
    assert_rows_equal(
        jobs.license_scan(spark, write_corpus(tmp_path, documents=rows)),
        [
            *[(1, 12, 3, 1, 5, "cc-by,reserved", "cc-by,reserved", 1.0)] * 2,
            (1, 1, 0, None, None, "", "", 0.0),
            (2, 0, 0, None, None, "", "", 0.0),
            (3, 0, 0, None, None, "", "", 0.0),
            (None, 40_003, 1, 40_000, 40_000, "gpl", "gpl", 1.0),
            (4, 5, 0, None, None, "", "mit", 0.8),
        ],
    )


def test_drops_documents_by_label_with_custom_templates(spark):
    scanner = LicenseScanner(
        [LicenseTemplate("private", "for members of the club only")]
    )
    texts = ["Only for the club members", "All rights reserved", "CC BY", None]
    documents_df = make_dataframe(spark, enumerate(texts))
    filtered_df = scanner.drop(documents_df, ["private", "reserved"])
    assert filtered_df.dtypes == documents_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id"), [(2,), (3,)])
    with pytest.raises(ValueError, match="needs a word"):
        LicenseScanner([LicenseTemplate("blank", "--")])
