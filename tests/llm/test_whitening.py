"""Rank-one updates against a full eigendecomposition; whitened vectors against the covariance they came from."""

import numpy as np
import pytest

from geodensity.llm.whitening import add_rows, fit_whitening, identity_error, rank_one_update, whiten


@pytest.mark.parametrize("kind", ["random", "equal rows", "few directions", "tiny and huge"])
def test_updates_match_full_decomposition(kind):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(60, 9))
    if kind == "equal rows":
        rows[:] = rows[0]
    elif kind == "few directions":
        rows = rows[:, :2] @ rng.normal(size=(2, 9))
    elif kind == "tiny and huge":
        rows *= 10.0 ** np.arange(-4, 5)
    values, axes = add_rows(np.zeros(9), np.eye(9), rows)
    scatter = rows.T @ rows
    assert np.allclose(axes.T @ axes, np.eye(9), atol=1e-12)
    assert np.allclose(axes * values @ axes.T, scatter, atol=1e-12 * np.abs(scatter).max())
    assert np.allclose(values, np.linalg.eigvalsh(scatter), atol=1e-12 * np.abs(scatter).max())


def test_update_by_nothing_changes_nothing():
    values, axes = rank_one_update(np.arange(3.0), np.eye(3), np.zeros(3))
    assert values.tolist() == [0, 1, 2] and (axes == np.eye(3)).all()


def table(spark, vectors, parts=5):
    rows = [(i, v, "x", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id int, embedding array<bigint>, whitened string, extra int").repartition(parts)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 30).astype(int) + 10**6
    x[100:260] = x[0]
    odd = [None, [], [1, 2], [1, 2, 3, 4, 5, None]]
    vectors = table(spark, x.tolist() + odd)
    fitted = fit_whitening(vectors, components=4)
    rows = sorted(whiten(vectors, fitted).collect())
    assert len(rows) == 500 and rows[0]["extra"] == 7
    scaled = 500 * x - x.sum(axis=0)
    assert [r["deviation"] for r in rows] == (scaled**2).sum(axis=1).tolist()
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(variances[:1:-1])
    got = np.array([r["whitened"] for r in rows])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(fitted.explained, variances[:1:-1] / variances.sum())
    assert identity_error(vectors, fitted) < 1e-10


def test_vectors_without_spread_have_no_axes(spark):
    vectors = table(spark, [[3, 4, 5]] * 9)
    fitted = fit_whitening(vectors)
    assert [(r["deviation"], r["whitened"]) for r in whiten(vectors, fitted).collect()] == [(0, [])] * 9
    assert identity_error(vectors, fitted) == 0


def test_table_without_vectors(spark):
    assert fit_whitening(table(spark, [None, []])) is None
