"""Test Huffman codes against a brute-force search, and lossless token store round trips."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_dataframe, generate_text, get_tokenizer_path
from tilltrip.llm import tokenizing
from tilltrip.llm.huffman import HuffmanCode, limited_code_lengths
from tilltrip.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tilltrip.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *" \n\t\r.,'aZ7é \u0085 漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\0",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(), 2)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_MEMO_BYTES", 2000)
        ids, counts = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    ids_per_text = np.split(ids, counts.cumsum()[:-1])
    assert [text_ids.tolist() for text_ids in ids_per_text] == [
        *map(library_ids, texts)
    ]


def test_encodes_full_texts_when_tokenizer_does_not_support_chunking():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words.\nmore", None, generate_text(0, 9_000)]
    ids, counts = TextEncoder(path, 2).encode(pa.array(texts))
    encode = Tokenizer.from_file(path).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ] == expected


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array([0, *counts]), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    feasible = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths[0] == 0 and (feasible == lengths[1:]).all(axis=1).any()
    assert lengths[1:] @ np.array(counts) == (feasible @ counts).min()


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="at most 2 bits"):
        limited_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    # The codes are 10, 0, 110 and 111.
    code = HuffmanCode([2, 1, 3, 3], block_tokens=2)
    payloads, checkpoints = code.encode(np.array([3, 1, 0, 2, 3, 1]), np.array([5, 1]))
    assert payloads.to_pylist() == [bytes([0b111_0_10_11, 0b0_111_0000]), bytes(1)]
    assert checkpoints.to_pylist() == [[0, 4, 9], [0]]
    assert code.decode(payloads[:1], pa.array([[4]]), np.array([2])).tolist() == [0, 2]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1, max_size=200), min_size=1),
    st.sampled_from([6, 11, 20]),
    st.integers(1, 70),
)
def test_encode_decode_round_trip(sequences, max_bits, block_tokens):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), max_bits), block_tokens)
    ids = np.concatenate(sequences)
    counts = np.array([*map(len, sequences)])
    assert code.lengths.max() == max_bits
    assert (code.decode(*code.encode(ids, counts), counts) == ids).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 40), st.integers(0, 40)),
        min_size=2,
    )
)
def test_decode_between_returns_requested_ranges(segment_lengths):
    starts, range_lengths, suffix_lengths = np.array(segment_lengths).T
    counts = starts + range_lengths + suffix_lengths
    stops = starts + range_lengths
    ids = np.random.default_rng(0).integers(40, size=counts.sum())
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), 11), block_tokens=7)
    sequences = np.split(ids, counts.cumsum()[:-1])
    expected = [seq[start:stop] for seq, start, stop in zip(sequences, starts, stops)]
    # Skip the first sequence, since a Spark task can also receive sliced batches.
    actual = code.decode_between(
        *(arr[1:] for arr in (*code.encode(ids, counts), starts, stops))
    )
    assert actual.tolist() == np.concatenate(expected[1:]).tolist()


def test_store_keeps_all_documents_sorted_across_files(spark, tmp_path, library_ids):
    rows = [(n * 7 % 101 - 20, generate_text(n, n * 3, "east")) for n in range(101)]
    rows += [
        (500, None),
        (501, "x" * 70_000),
        (502, "twice"),
        (502, "twice"),
        (None, "no id"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        make_dataframe(session, rows),
        str(tmp_path),
        TextEncoder(get_tokenizer_path(), 2),
        12,
        16,
    )

    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(
        stored_rows, [rows[-1], *sorted(rows[:-1])], strict=True
    ):
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == library_ids(text)
        start += len(row.ids) // 4

    part_tables = [
        pq.read_table(file) for file in sorted(tmp_path.glob("documents/part-*"))
    ]
    assert len(part_tables) > 1
    assert pa.concat_tables(part_tables)["doc_id"].to_pylist() == [
        row.doc_id for row in stored_rows
    ]
    assert (
        max(json.loads((tmp_path / "manifest.json").read_text())["code_lengths"]) <= 12
    )


def test_read_fails_without_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))


def test_token_range_matches_corpus_slice(spark, tmp_path, library_ids):
    texts = [generate_text(n, 3 * n) for n in range(30)]
    path = str(tmp_path)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    documents_df = make_dataframe(session, enumerate(texts), partitions=1)
    write_token_store(
        documents_df, path, TextEncoder(get_tokenizer_path(), 2), block_tokens=16
    )

    tokens = [
        *enumerate(
            (n, token) for n, text in enumerate(texts) for token in library_ids(text)
        )
    ]
    for start, stop in [
        (0, 1),
        (203, 205),
        (77, len(tokens) - 50),
        (2_000, 10**12),
        (40, 40),
    ]:
        range_df = read_token_range(spark, path, start, stop)
        actual = sorted(
            (offset, (row.doc_id, token))
            for row in range_df.collect()
            for offset, token in enumerate(
                np.frombuffer(row.ids, "<u4").tolist(), row.start
            )
        )
        assert actual == tokens[start:stop]
    assert (
        "GreaterThanOrEqual(part,"
        in range_df._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="start <= stop"):
        read_token_range(spark, path, 5, 4)
