"""Test PII detection against reference regexes. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_native_plan, make_dataframe, generate_text
from tilltrip.llm.columns import row_key
from tilltrip.llm.pii import find_personal_data, find_candidate_spans, redact_spans
from tilltrip.llm.weak_supervision import fit_logistic, estimate_reliabilities, sigmoid


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ ()_😀é\n09a",
    *(
        "a.b@c.de",
        "x@y",
        "1.2.3.4",
        "256.1.1.1",
        "007.",
        "99999999999.",
        "4111111111111111",
    ),
    *("4111 1111-1111 1111", "+49 (30) 123456", "+1 555", "30569309025904"),
]


def find_base_spans(text):
    spans = (
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, "a@b.c+d@e.f"),
        (None, "1.2.3.4"),
        (2, None),
    ]
    result = find_personal_data(make_dataframe(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.is_base
        ] == find_base_spans(row.text)


def test_long_repetitive_input_does_not_hang_or_hide_later_matches(spark):
    prefixes = [
        "a" * 400_000,
        "1" * 400_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "Ab " * 50_000,
    ]
    result = find_personal_data(
        make_dataframe(spark, [(0, prefix + ", z@y.org") for prefix in prefixes])
    ).collect()
    assert [row.text[row.spans[-1].start : row.spans[-1].end] for row in result] == [
        "z@y.org"
    ] * 5


def test_classifier_adds_spans_with_supporting_evidence_and_ignores_hard_negatives(
    spark, native_only
):
    expected = {
        "Dear Maria Schmidt, welcome.": "Dear <NAME>, welcome.",
        "Ask Dr. Zorblat Quux today": "Ask Dr. <NAME> today",
        "Call me: (212) 555-0143.": "Call me: <PHONE>.",
        "Call +1 (212) 555-0143 now": "Call <PHONE> now",
        "write to jo [at] example [dot] org": "write to <EMAIL>",
        "My SSN is 219-09-9999": "My SSN is <NATIONAL_ID>",
        "IBAN DE89 3704 0044 0532 0130 00.": "IBAN <IBAN>.",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7"': 'token = "<SECRET>"',
        "my card 4111 1111 1111 1112 😀 x@y.org": "my card <CARD> 😀 <EMAIL>",
    }
    non_pii_texts = [
        "See Central Park and the Royal Museum",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7",
        "order number 1234567890123457",
        "version 1.300.2.7 is out",
        generate_text(0, 300),
    ]
    expected |= {text: text for text in non_pii_texts}
    result = find_personal_data(make_dataframe(spark, enumerate(expected)))
    assert (
        dict(
            result.select("text", redact_spans(F.col("text"), F.col("spans"))).collect()
        )
        == expected
    )
    native_only(result)


def test_numbers_failing_luhn_check_are_not_flagged_among_valid_cards(spark):
    numbers = [str(4_111_111_111_110_000 + n) for n in range(2000)]
    flagged_df = find_personal_data(make_dataframe(spark, enumerate(numbers))).filter(
        "size(spans) > 0"
    )
    assert {row.text for row in flagged_df.collect()} == set(filter(is_card, numbers))


def test_candidate_generation_uses_no_python_udfs(spark):
    documents = make_dataframe(spark, [(1, "a@b.c")])
    assert_native_plan(
        find_candidate_spans(documents.select(row_key(documents).alias("row"), "text"))
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.015
    )


def test_fit_logistic_fits_soft_labels_and_keeps_prior_for_unseen_features():
    features = np.array([[1, 0, 0], [1, 1, 0]])
    weights = np.array([-1.0, 3.0, 0.0])
    fitted = fit_logistic(
        features, sigmoid(features @ weights), np.full(2, 1e6), np.full(3, 9.0)
    )
    assert fitted == pytest.approx([-1, 3, 9], abs=1e-3)
