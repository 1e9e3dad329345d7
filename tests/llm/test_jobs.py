"""Test every corpus job and the pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    split_ascii_words,
    replace_words,
    generate_text,
    get_tokenizer_path,
    write_corpus,
)
from tilltrip.llm import equivalent_sql, jobs
from tilltrip.llm.__main__ import main
from tilltrip.llm.tables import read_documents
from tilltrip.llm.token_store import read_token_store
from tilltrip.sources.tables import write_table, get_table_path

PER_DOCUMENT_JOBS = [
    jobs.quality_scores,
    jobs.huffman_tokens,
    jobs.source_mixture,
    jobs.language_id,
    jobs.fuzzy_line_dedup,
    jobs.minimax_shards,
    jobs.personal_data,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.license_scan,
]
OTHER_JOBS = [jobs.threshold_top_k, jobs.whitened_embeddings, jobs.phrase_collocations]
ALL_JOBS = [*PER_DOCUMENT_JOBS, *OTHER_JOBS, corpus_pipeline.run]
BENCHMARK_ITEM = generate_text(-1, 30)
EDGE_CASE_DOCUMENTS = [
    *((n, generate_text(n, 60), "north", "web", 500) for n in range(8)),
    *[(8, "😀 jo@example.org 10.0.0.1", "north", "web", 25)] * 2,
    (8, BENCHMARK_ITEM, None, None, 0),
    (9, None, "north", "web", -1),
    (10, "", "south", "", None),
    (-(2**63), generate_text(9, 30_000), "north", "books"),
    (2**63 - 1, " \n\0", "south"),
    (None, "no id at all", "north", "web"),
    (None, None),
    (11, "Ka tor. " * 30, None, "web"),
]


def run_jobs_concurrently(spark, job_functions, data_dir):
    """Run jobs in a thread pool, since jobs on small tables spend most of their time waiting."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda f: f(spark, data_dir).toArrow(), job)
            for job in job_functions
        }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[(1, 1), (1, 0), (2, None), (None, 1), (8, 0), (9, 0), (77, 1)],
        benchmark=[(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None), (2, "")],
        embeddings=[
            (0, [1.0, 2.0]),
            *[(1, [0.5])] * 2,
            (50, None),
            (None, [1.0]),
            (2, [None]),
        ],
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return run_jobs_concurrently(spark, ALL_JOBS, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, ALL_JOBS, write_corpus(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def on_samples(spark, medium_dir):
    selected_jobs = [
        jobs.near_duplicates,
        jobs.threshold_top_k,
        jobs.quality_scores,
        jobs.language_id,
    ]
    return run_jobs_concurrently(
        spark, [*selected_jobs, jobs.phrase_collocations, jobs.license_scan], medium_dir
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_row_per_edge_case_document(on_odd_rows, job):
    doc_ids = on_odd_rows[job].result()["doc_id"].to_pylist()
    assert Counter(doc_ids) == Counter(row[0] for row in EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_empty_output_with_same_schema(
    on_odd_rows, on_empty_tables, job
):
    populated = on_odd_rows[job].result()
    empty = on_empty_tables[job].result()
    assert len(populated) and not len(empty)
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


def test_pii_spans_use_code_point_offsets(on_odd_rows):
    rows = on_odd_rows[jobs.personal_data].result().to_pylist()
    actual = {tuple(row.values())[1:] for row in rows}
    spans = "email:2:16,ip:17:25"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert actual == {(1, 1, 0, 0, digest, spans, 2), (0, 0, 0, 0, empty_digest, "", 0)}


def expected_token_store_rows(documents):
    """Yield the expected ``(doc_id, start, length, checksum)`` for each ``(doc_id, text)`` pair."""
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    start = 0
    tokenized = [
        (n, [*encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in documents
    ]
    for doc_id, token_ids in sorted(
        tokenized, key=lambda doc: (doc[0] is not None, doc[0], len(doc[1]))
    ):
        yield doc_id, start, len(token_ids), zlib.crc32(
            np.array(token_ids, "<u4").tobytes()
        )
        start += len(token_ids)


def get_result_rows(future):
    return [tuple(row.values()) for row in future.result().to_pylist()]


def test_stored_token_lengths_and_checksums_match_tokenizer(on_odd_rows):
    expected = expected_token_store_rows(row[:2] for row in EDGE_CASE_DOCUMENTS)
    assert Counter(get_result_rows(on_odd_rows[jobs.huffman_tokens])) == Counter(
        expected
    )


def test_sharding_reports_sizes_and_checksums_and_isolates_longest_text(on_odd_rows):
    rows = get_result_rows(on_odd_rows[jobs.minimax_shards])
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = (
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in encoded
    )
    assert Counter((*row[:4], row[6]) for row in rows) == Counter(expected)
    longest = max(rows, key=lambda row: row[1])
    assert [row for row in rows if row[4] == longest[4]] == [longest]


def test_mixture_upsamples_small_sources_3x_and_does_not_truncate_long_text(
    on_odd_rows,
):
    rows = get_result_rows(on_odd_rows[jobs.source_mixture])
    word_counts = [
        (doc_id, len(split_ascii_words(text)))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = (
        (doc_id, count, count if count == 30_000 else 3 * count)
        for doc_id, count in word_counts
    )
    assert Counter((row[0], row[1], row[4]) for row in rows) == Counter(expected)


def test_pipeline_stores_edge_case_documents_in_known_languages(on_odd_rows):
    texts_by_id = {doc_id: text for doc_id, text, *_ in EDGE_CASE_DOCUMENTS}
    expected_ids = [-(2**63), *[*range(8), 11] * 3]
    expected = expected_token_store_rows(
        (doc_id, texts_by_id[doc_id]) for doc_id in expected_ids
    )
    assert sorted(get_result_rows(on_odd_rows[corpus_pipeline.run])) == [*expected]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_intermediate_stages_handle_unfiltered_edge_case_rows(
    spark, odd_dir, name, stage
):
    id_counts = Counter(row[0] for row in EDGE_CASE_DOCUMENTS)
    expected = {
        "near_duplicates": id_counts - Counter([8]),
        "decontamination": id_counts - Counter([8]),
        "source_mixture": Counter(
            {n: 3 * count for n, count in id_counts.items()} | {-(2**63): 1, 10: 0}
        ),
    }
    documents_df = read_documents(spark, odd_dir)
    result_df = stage(spark, documents_df, odd_dir)
    assert result_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == expected[name]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.near_duplicates, equivalent_sql.SHINGLE_COMPONENTS, id="components"
        ),
        pytest.param(
            jobs.threshold_top_k, equivalent_sql.TOP_INNER_PRODUCTS, id="search"
        ),
        pytest.param(
            jobs.phrase_collocations, equivalent_sql.TOP_COLLOCATIONS, id="phrases"
        ),
        pytest.param(jobs.license_scan, equivalent_sql.LICENSE_PHRASES, id="licenses"),
    ],
)
def test_job_matches_equivalent_sql(on_samples, medium_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(medium_dir, name)}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    spark_only_columns = ["labels", "score"] if job is jobs.license_scan else []
    assert len(expected)
    assert_tables_equal(
        on_samples[job].result().drop_columns(spark_only_columns), expected
    )


@pytest.mark.parametrize(
    ("job", "guess", "table", "truth", "fold"),
    [
        (jobs.quality_scores, "predicted", "labels", "quality", (5, 0)),
        (jobs.language_id, "lang_pred", "documents", "lang", (4, 2)),
    ],
)
def test_held_out_accuracy_exceeds_95_percent(
    on_samples, medium_dir, job, guess, table, truth, fold
):
    ground_truth = pq.read_table(
        get_table_path(medium_dir, table), columns=["doc_id", truth]
    )
    rows = (
        on_samples[job]
        .result()
        .join(ground_truth, "doc_id", join_type="inner")
        .to_pylist()
    )
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]
        )
    is_correct = [row[guess] == row[truth] for row in rows if row["held_out"]]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_each_pipeline_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 100), "north", "ab"[n % 2]) for n in range(14)]
    rows += [(20, "12 34", "north", "a"), (21, rows[0][1], None, "a")]
    rows += [(22, replace_words(rows[1][1], 50), "north", "a")]
    rows += [
        (23, f"{generate_text(23, 50)} {BENCHMARK_ITEM}", "north", "a"),
        (24, generate_text(24, 90, "south"), None, "a"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)])
    documents_df, ids_by_stage = read_documents(spark, data_dir), []
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = write_table(
            stage(spark, documents_df, data_dir), f"{data_dir}/{name}"
        )
        ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    clean_ids = list(range(14))
    assert ids_by_stage[:3] == [[*clean_ids, 21, 22, 23], [*clean_ids, 23], clean_ids]
    assert Counter(doc_id % 2 for doc_id in ids_by_stage[3]) == {0: 10, 1: 4}
    assert ids_by_stage[4] == ids_by_stage[3]


def test_cli_writes_result_rows_and_token_store(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(2, "Hello world"), (1, None)])
    main(["huffman_tokens", data_dir, f"{data_dir}/out"])
    result_df = spark.read.parquet(f"{data_dir}/out/rows").drop("ids_crc32")
    assert sorted(result_df.collect()) == [(1, 0, 1), (2, 1, 3)]
    assert read_token_store(spark, f"{data_dir}/out/store").count() == 2


def test_cli_writes_shards_matching_reported_assignments(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "same"), (2, "other"), (3, "same")]
    )
    main(["minimax_shards", data_dir, f"{data_dir}/out"])
    for subdir in ("rows", "store/documents"):
        result_df = spark.read.parquet(f"{data_dir}/out/{subdir}").select(
            "doc_id", "shard"
        )
        assert sorted(result_df.collect()) == [(1, 0), (2, 1), (3, 0)]
