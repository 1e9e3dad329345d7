"""Test the eigensolver against LAPACK, and whitening against a NumPy reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.llm.corpus import write_corpus
from tilltrip.llm import jobs, whitening
from tilltrip.llm.eigenpairs import leading_eigenpairs, tridiagonalize
from tilltrip.llm.whitening import Moments, Whitening
from tilltrip.sources.tables import get_table_path

RNG = np.random.default_rng(0)


def make_matrix_with_eigenvalues(eigenvalues):
    rotation = np.linalg.qr(RNG.normal(size=(len(eigenvalues), len(eigenvalues))))[0]
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": make_matrix_with_eigenvalues(RNG.normal(size=70)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 9 + [2.0] * 9 + [0.0] * 9),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(20.0)),
    "identity": np.eye(40),
    "diagonal": np.diag([1.0, 3, 3, 0, 2]),
    # Wilkinson matrix: the largest eigenvalues come in pairs that agree to 14 digits.
    "paired": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "single": np.array([[4.0]]),
    "zero": np.zeros((3, 3)),
}


def assert_leading_eigenpairs(matrix, count):
    values, vectors = leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * np.abs(expected).max()
    assert values == pytest.approx(expected[:count], abs=tolerance, rel=0)
    assert vectors @ matrix == pytest.approx(
        values[:, None] * vectors, abs=tolerance, rel=0
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-11)


def make_vectors_df(spark, matrix):
    rows = [(n, None if row is None else [*row]) for n, row in enumerate(matrix)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(
        5
    )


def project_vectors(model, df):
    projected_df = df.select("vec_id", model.project(F.col("vector")))
    return [coordinates for _, coordinates in sorted(projected_df.collect())]


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_and_orthonormal_including_clustered_eigenvalues(name):
    assert_leading_eigenpairs(MATRICES[name], 20)


@settings(deadline=None, database=None)
@given(
    arrays(
        int,
        st.tuples(st.integers(1, 9), st.integers(1, 9)),
        elements=st.integers(-2, 2),
    )
)
def test_eigenpairs_of_small_covariances_of_any_rank(samples):
    assert_leading_eigenpairs(samples.T @ samples * 1.0, 9)


def test_sturm_sequence_counts_eigenvalues_below_each_shift():
    tridiagonal, _ = tridiagonalize(make_matrix_with_eigenvalues(np.arange(12.0)))
    assert tridiagonal.count_below(np.arange(13) - 0.5).tolist() == [*range(13)]


def test_covariance_is_numerically_stable_with_large_mean(spark):
    samples = RNG.integers(-9, 9, (10_000, 4)) * 1.0
    count, mean, covariance = Moments.of(
        make_vectors_df(spark, (samples + 1e9).tolist())
    )
    assert (count, mean - 1e9) == (
        10_000,
        pytest.approx(samples.mean(axis=0), abs=1e-6),
    )
    assert covariance == pytest.approx(np.cov(samples.T, bias=True), abs=1e-9)


def test_reloaded_model_whitens_vectors_and_detects_drift(spark, tmp_path):
    matrix = RNG.normal(size=(400, 6)) @ RNG.normal(size=(6, 6)) + 50
    df = make_vectors_df(spark, matrix.tolist())
    fitted = Whitening.fit(df, 4)
    fitted.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert project_vectors(loaded, df) == project_vectors(fitted, df)
    assert np.cov(np.array(project_vectors(loaded, df)).T, bias=True) == pytest.approx(
        np.eye(4)
    )
    assert loaded.identity_error(df) < 1e-10
    assert loaded.identity_error(
        make_vectors_df(spark, (2 * matrix).tolist())
    ) == pytest.approx(3)
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        Whitening.load(spark, f"{tmp_path}/nowhere")


def test_handles_malformed_vectors_and_zero_variance_components(spark, monkeypatch):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    model = Whitening.fit(
        make_vectors_df(spark, [[], [2.0], [2.0, 0.0, 0.0], [0.0], *invalid_vectors]),
        16,
    )
    assert (model.variances, model.explained) == (
        pytest.approx([1]),
        pytest.approx([1]),
    )
    actual = project_vectors(
        model, make_vectors_df(spark, [[], [4.0, 1.0, 1.0, 9.0], *invalid_vectors])
    )
    assert actual == [pytest.approx([-1]), pytest.approx([3]), *[None] * 4]

    for constant_vectors in ([], [[]], [[0.1, 0.7]] * 7):
        model = Whitening.fit(make_vectors_df(spark, constant_vectors), 16)
        assert project_vectors(model, make_vectors_df(spark, [[1.0]])) == [[]]
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 1)
    with pytest.raises(ValueError, match="at most 1 dimensions"):
        Whitening.fit(make_vectors_df(spark, [[1.0, 2.0]]), 1)


def test_job_matches_reference_and_fits_on_deduplicated_vectors(
    spark, medium_dir, tmp_path
):
    embeddings = pq.read_table(get_table_path(medium_dir, "embeddings"))[
        "embedding"
    ].to_pylist()
    embeddings += [embeddings[0]] * 250 + [embeddings[1][:9]]
    invalid_vectors = [None, [None], [math.nan], [3e38]]
    data_dir = write_corpus(
        tmp_path, embeddings=[*enumerate(embeddings + invalid_vectors)]
    )
    result = jobs.whitened_embeddings(spark, data_dir, f"{data_dir}/model").toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: np.reshape(column, (-1, 16))
        for name, column in result.to_pydict().items()
    }

    padded = np.array(
        [embedding + [0] * (64 - len(embedding)) for embedding in embeddings]
    )
    points = np.floor(64 * padded).astype(int) + 1_000_000
    unique_points = np.unique(points, axis=0)
    n = len(unique_points)
    sums = unique_points.sum(axis=0)
    covariance = np.cov(unique_points.T, bias=True)
    values, vectors = (arr[..., ::-1][..., :16] for arr in np.linalg.eigh(covariance))
    whitened = (points - sums / n) @ vectors / np.sqrt(values)
    signs = np.sign((whitened * actual["whitened"]).sum(axis=0))

    assert (actual["vec_id"].T == np.arange(len(points))).all()
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == ((n * points - sums) ** 2).sum(axis=1)).all()
    assert np.abs(actual["whitened"] * signs - whitened).max() < 1e-8
    assert np.abs(actual["explained"] - values / covariance.trace()).max() < 1e-12
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-10
    )
    assert len(np.unique(actual["whitened"], axis=0)) == n
    assert Whitening.load(spark, f"{data_dir}/model").variances == pytest.approx(values)
