"""Whitening against the eigenvectors of a covariance computed in one piece."""

import numpy as np
import pytest

from ordersync.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string, n string"


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(3)
    spread = np.array([900, 300, 80, 20, 5, 1])
    free = np.floor(rng.normal(size=(500, 6)) * spread) @ rng.integers(-3, 4, (6, 6)) + 100_000
    return np.column_stack([free, free[:, 0] - free[:, 1], np.full(500, 7.0)])  # one dependent, one constant


@pytest.fixture(scope="module")
def rows(spark, matrix):
    odd = [None, [], [1.0, 2.0], [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    data = [(i, v) for i, v in enumerate(matrix.tolist() + odd)]
    return spark.createDataFrame([(i, v, "x", "y") for i, v in data + data[:3]], SCHEMA).repartition(5)


def test_components_and_variances(rows, matrix):
    seen = np.vstack([matrix, matrix[:3]])  # repeated rows count each
    fitted = whitening.fit_whitening(rows)
    assert fitted.n == 503 and fitted.sums.tolist() == seen.sum(0).tolist()
    centred = seen - seen.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(seen))
    rank = len(fitted.variances)
    assert rank == np.linalg.matrix_rank(centred) and (np.diff(fitted.variances) <= 0).all()
    np.testing.assert_allclose(fitted.variances, values[::-1][:rank], rtol=1e-9)
    np.testing.assert_allclose(fitted.total_variance, values.sum(), rtol=1e-12)
    same = np.abs((fitted.components * vectors[:, ::-1][:, :rank]).sum(0))
    np.testing.assert_allclose(same, 1, rtol=1e-9)


def test_whitened_rows(rows, matrix):
    fitted = whitening.fit_whitening(rows)
    found = whitening.whiten(rows, fitted, 4)
    assert found.columns == ["vec_id", "embedding", "n", "whitened"]
    got = {r["vec_id"]: r["whitened"] for r in found.collect()}
    assert sorted(got) == list(range(500)) and found.count() == 503
    want = (matrix - fitted.mean) @ fitted.components[:, :4] / np.sqrt(fitted.variances[:4])
    np.testing.assert_allclose([got[i] for i in range(500)], want, rtol=1e-9, atol=1e-12)
    assert whitening.identity_error(found, 4) < 1e-10


def test_no_rows_and_no_variance(rows):
    for few in (rows.limit(0), rows.where("vec_id >= 500"), rows.where("vec_id = 5")):
        fitted = whitening.fit_whitening(few.where("size(embedding) = 8 or embedding is null"))
        assert len(fitted.variances) == 0
        assert all(r["whitened"] == [] for r in whitening.whiten(few, fitted).collect())
        assert whitening.identity_error(whitening.whiten(few, fitted), 0) == 0


def test_factors():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 32):
        a = rng.normal(size=(size, size))
        factor = whitening.pivoted_cholesky(a @ a.T)
        np.testing.assert_allclose(factor @ factor.T, a @ a.T, atol=1e-12 * size)
        turned = whitening.orthogonal_columns(factor)
        np.testing.assert_allclose(turned @ turned.T, a @ a.T, atol=1e-12 * size)
        products = turned.T @ turned
        lengths = np.sqrt(np.diag(products))
        assert np.abs(products / np.outer(lengths, lengths) - np.eye(size)).max() < 1e-14 * size
