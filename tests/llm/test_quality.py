"""Test the factorization machine against its mathematical definition and on held-out texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_dataframe, generate_text, words
from tilltrip.llm.quality import (
    FactorizationMachine,
    QualityModel,
    loss_gradient,
    margins,
)
from tilltrip.llm.quality_features import SparseRows, featurize

SPARSE_ROWS = SparseRows(
    np.array([3, 1, 4]), np.array([0, 2, 5, 1, 0, 1, 3, 5]), np.arange(1, 9) / 4
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (7, 4))


def fit_and_score(spark, estimator, rows, labels, metadata=()):
    documents = make_dataframe(spark, rows)
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    model = estimator.fit(documents, labels_df, metadata)
    return np.array(
        sorted(documents.select("doc_id", model.score(F.col("text"))).collect())
    )[:, 1]


def test_linear_time_margin_matches_pairwise_sum():
    for row_index, margin in enumerate(margins(PARAMETERS, SPARSE_ROWS)[0]):
        row = SPARSE_ROWS.take(np.array([row_index]))
        terms = PARAMETERS[row.columns] * row.values[:, None]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert margin == pytest.approx(
            PARAMETERS[-1, 0] + terms[:, 0].sum() + interactions
        )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0.5])

    def loss(parameters):
        log_odds = margins(parameters, SPARSE_ROWS)[0]
        return (np.logaddexp(0, log_odds) - labels * log_odds).mean()

    gradient = np.zeros_like(PARAMETERS)
    active_indices, sparse_gradient = loss_gradient(PARAMETERS, SPARSE_ROWS, labels)
    gradient[active_indices] = sparse_gradient
    steps = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (loss(PARAMETERS + step) - loss(PARAMETERS - step)) / 2e-6 for step in steps
    ]
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_features_are_independent_of_other_texts_in_batch():
    def dense_features(texts, row_index):
        tags = pa.array([[]] * len(texts), pa.list_(pa.string()))
        sparse_row = featurize(pa.array(texts, pa.string()), tags, 1024).take(
            np.array([row_index])
        )
        return np.bincount(sparse_row.columns, sparse_row.values, 1024)

    texts = ["b a.\nb a.", None, "", "A | B", "a c b"]
    for row_index, text in enumerate(texts):
        assert dense_features(texts, row_index) == pytest.approx(
            dense_features([text or ""], 0)
        )


def test_separates_held_out_prose_from_texts_with_trailing_junk(spark):
    def make_text(n):
        junk = [" | ".join(words(n, 90)), "!! ".join(words(n, 90)).upper(), "buy " * 90]
        return (
            generate_text(n, 30)
            + " "
            + (junk[n // 4 % 3] if n % 4 == 0 else generate_text(-n, 90))
        )

    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    scores = fit_and_score(
        spark, FactorizationMachine(), [(n, make_text(n)) for n in range(400)], labels
    )
    assert ((scores[300:] >= 0.3) == (np.arange(300, 400) % 4 > 0)).all()


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        (n, ("sale", "study")[n % 2], None, ("shop", "lab")[n // 2 % 2])
        for n in range(240)
    ]
    is_positive = np.arange(240) % 2 == np.arange(240) // 2 % 2
    labels = [(n, int(is_positive[n])) for n in range(200)]
    scores = fit_and_score(
        spark, FactorizationMachine(shards=2), rows, labels, [F.col("source")]
    )
    assert ((scores > 0.5) == is_positive).all()


def test_flipping_any_label_in_shard_changes_learned_parameters():
    estimator = FactorizationMachine(width=64, min_steps=1, batch_rows=4)

    def train_shard(labels):
        shard = pa.table(
            {"label": labels, "columns": [[0]] * 50, "values": [[1.0]] * 50}
        )
        return estimator._descend(np.zeros((2, 65, 5)), 0, shard)[0]

    assert all(
        (train_shard(flipped_labels) != train_shard(np.zeros(50))).any()
        for flipped_labels in np.eye(50)
    )


def test_trains_on_exactly_the_sampled_examples(spark):
    ids_df = spark.range(60_000).selectExpr("id AS doc_id", "xxhash64(0, id) AS draw")
    ids_in_sample_order = [row.doc_id for row in ids_df.orderBy("draw").collect()]
    estimator = FactorizationMachine(width=256, max_examples=56_000, shards=1, rounds=1)

    def fit_parameters(flipped_id):
        label = ((F.col("doc_id") % 2 == 0) != (F.col("doc_id") == flipped_id)).cast(
            "int"
        )
        model = estimator.fit(
            ids_df.withColumn("text", F.lit("a")), ids_df.withColumn("label", label)
        )
        return model.parameters.value

    baseline = fit_parameters(-1)
    assert (fit_parameters(ids_in_sample_order[55_999]) != baseline).any()
    assert (fit_parameters(ids_in_sample_order[56_000]) == baseline).all()


def test_long_text_is_scored_without_truncation(spark):
    parameters = np.random.default_rng(0).normal(0, 0.05, (1025, 3)).astype(np.float32)
    model = QualityModel(spark.sparkContext.broadcast(parameters), [])
    texts = [f"{generate_text(0, 9)} " * 50_000 + suffix for suffix in ("", "BUY NOW!")]
    features = featurize(
        pa.array(texts), pa.array([[], []], pa.list_(pa.string())), 1024
    )
    expected = 1 / (1 + np.exp(-margins(parameters, features)[0]))
    scored_df = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    assert [score for _, score in sorted(scored_df.collect())] == pytest.approx(
        expected
    )
    assert expected[0] != pytest.approx(expected[1])


def test_scores_default_to_one_half_without_labels(spark):
    scores = fit_and_score(
        spark, FactorizationMachine(), [(1, "a b"), (2, None)], [(1, None)]
    )
    assert scores.tolist() == [0.5, 0.5]


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    parameters = np.random.default_rng(0).normal(0, 0.05, (1025, 3)).astype(np.float32)
    model = QualityModel(spark.sparkContext.broadcast(parameters), [F.col("source")])
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model", model.metadata)
    documents = make_dataframe(
        spark, [(n, generate_text(n, 5 * n), None, "ab"[n % 2]) for n in range(6)]
    )
    score_pairs = documents.select(
        *(scorer.score(F.col("text")) for scorer in (model, loaded_model))
    ).collect()
    assert len(set(score_pairs)) == 6 and all(
        before == after for before, after in score_pairs
    )
