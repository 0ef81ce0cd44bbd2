"""Tests for eigenvector refinement against known decompositions and whitening against NumPy."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, index_by_key
from walkshed.llm import corpus, eigen
from walkshed.llm.eigen import refined_eigenvectors
from walkshed.llm.reports import whitened_embeddings
from walkshed.llm.whitening import fit_whitening

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "separate": np.linspace(9, 1, 60),
    "closer than single precision": 1 + 1e-9 * np.arange(40.0)[::-1],
    "clusters in clusters": np.array([5, 2 + 1e-7 + 1e-11, 2 + 1e-7, 2 + 1e-11, 2, 1]),
    "equal": np.repeat([3.0, 1.0, 0.0], 10),
    "graded": 10.0 ** -np.arange(0, 20, 0.25),
    "beyond single precision's range": np.array([3e200, 2e200, -1e200]),
    "one": np.array([4.0]),
    "large": np.sort(np.random.default_rng(0).exponential(size=400) ** 4)[::-1],
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T, basis


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name, seed):
    expected = SPECTRA[name]
    matrix = make_matrix_with_spectrum(expected, seed)[0]
    values, vectors = refined_eigenvectors(matrix)

    assert np.abs(values - expected).max() < 1e-13 * expected[0]
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_subproblems_resolve_eigenvalue_gaps_below_single_precision(monkeypatch):
    matrix, basis = make_matrix_with_spectrum(np.array([7, 3 + 2e-9, 3 + 1e-9, 3, 1]))
    solver = eigen.rough_eigenvectors
    solver_inputs = []
    monkeypatch.setattr(
        eigen, "rough_eigenvectors", lambda m: solver_inputs.append(m) or solver(m)
    )

    vectors = refined_eigenvectors(matrix)[1]

    assert np.abs(vectors.T @ basis) == pytest.approx(np.eye(5), abs=1e-5)
    assert np.abs(solver(solver_inputs[0])[1][:, ::-1].T @ basis) != pytest.approx(
        np.eye(5), abs=0.01
    )
    assert [len(m) for m in solver_inputs[:2]] == [5, 3] and {
        m.dtype.name for m in solver_inputs
    } == {"float32"}


def test_initial_decomposition_is_computed_in_single_precision():
    matrix = make_matrix_with_spectrum(SPECTRA["separate"])[0].astype(np.float32)
    vectors = eigen.rough_eigenvectors(matrix)[1]
    downcast_vectors = np.linalg.eigh(matrix)[1]

    assert vectors.dtype == np.float32
    assert (
        np.finfo(np.float32).eps
        < np.abs(np.abs(vectors) - np.abs(downcast_vectors)).max()
        < 1e-3
    )


@pytest.mark.parametrize(
    "routines",
    [None, SimpleNamespace(eigh_lo=lambda m, signature: (m[0] * np.nan, m * np.nan))],
)
def test_refinement_handles_missing_or_failing_single_precision_routine(
    monkeypatch, routines
):
    matrix = make_matrix_with_spectrum(SPECTRA["separate"])[0]
    monkeypatch.setattr(np.linalg, "_umath_linalg", routines)

    assert refined_eigenvectors(matrix)[0] == pytest.approx(
        SPECTRA["separate"], abs=1e-12
    )


def test_whitening_report_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 9)) @ rng.normal(size=(9, 9)) + 5000
    vectors[::3] = vectors[0]
    invalid_vectors = [
        None,
        [None] * 9,
        [math.nan] * 9,
        [1.0] * 8 + [math.inf],
        [-math.inf] * 9,
    ]
    df = create_df(
        spark, enumerate(vectors.tolist() + invalid_vectors), EMBEDDINGS_SCHEMA
    )
    df.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")

    actual = (
        whitened_embeddings(spark, tmp_path).orderBy("vec_id", "component").toPandas()
    )

    quantized = np.floor(256 * vectors).astype(int)
    distinct = np.unique(quantized, axis=0)
    variances, axes = (
        part.T[::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (quantized - distinct.mean(axis=0)) @ axes[:4].T / np.sqrt(variances[:4])
    whitened = actual.whitened.to_numpy().reshape(600, 4)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert actual.component.tolist() == [1, 2, 3, 4] * 600 and set(actual.n) == {401}
    assert (
        actual.deviation[::4]
        == ((401 * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual.explained[:4].tolist() == pytest.approx(
        variances[:4] / variances.sum(), rel=1e-10
    )
    assert 0 < actual.identity_error.min() == actual.identity_error.max() < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    df = create_df(spark, enumerate([[-1e9], [0.0], [1e9]]), EMBEDDINGS_SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(whitened_embeddings(spark, tmp_path).collect())
    assert [(row.component, row.deviation) for row in actual] == [
        (1, None),
        (1, 0),
        (1, None),
    ]


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    vectors = [
        [2.0, 0.0, 0.0],
        [2.0, 0.0, 0.0],
        [-2.0],
        [],
        None,
        [1.0, None],
        [math.nan],
    ]
    df = create_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    df = df.withColumns(dict.fromkeys(["whitened", "vector", "a.b"], lit("mine")))

    model = fit_whitening(df)
    actual = index_by_key(model.apply(df), "vec_id")

    expected = np.outer([1, 1, -1, 0], [1.5**0.5, 0, 0])
    assert np.allclose([actual[n]["whitened"] for n in range(4)], expected)
    assert [actual[n]["whitened"] for n in (4, 5, 6)] == [None] * 3 and actual[0][
        "vector"
    ] == "mine"
    assert (model.count, model.explained.tolist()) == (3, [1, 0, 0])
    assert model.identity_error < 1e-12
    with pytest.raises(Exception, match="4 components"):
        model.apply(create_df(spark, [(None, [1.0] * 4)], EMBEDDINGS_SCHEMA)).collect()


def test_handles_equal_variances_and_chunked_covariance(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_STRIP", 1000)
    vectors = np.r_[np.eye(70), -np.eye(70)] @ make_matrix_with_spectrum(np.ones(70))[1]
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)

    whitened = np.array([row.whitened for row in fit_whitening(df).apply(df).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(70), abs=1e-12)
