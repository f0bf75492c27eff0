"""Whitened vectors against numpy's own eigenvectors."""

import numpy as np
import pytest

from market_lake.llm import whitening


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 3, 1e-9, 0, 0], [9.0] * 4 + [8.9999999999] * 4 + [1] * 30, [0] * 6, [2], [3, 1]])
def test_components_of_close_and_equal_eigenvalues(values):
    n, k = len(values), min(8, len(values))
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((n, n)))[0]
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.leading_components(a, k)
    assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * max(1, *values))
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-13)
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-13 * max(1, *values))


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(4)
    x = 100_000 + rng.integers(-1000, 1000, (300, 12)) @ rng.integers(-3, 4, (12, 12))
    odd = [(900, None, 1), (901, [1, None] * 6, 1), (None, x[0].tolist(), 1), (902, [], 1), (903, [7, 7], 1)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(0, x[0].tolist(), 1)] + odd
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened int")).toPandas()
    x = np.vstack([x, x[0], x[0]])
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    fitted = got[got.n == n]
    assert len(fitted) == n and fitted.vec_id.isna().sum() == 1 and not set(got.vec_id) & {900, 901, 902}
    numbers = fitted.vec_id.fillna(0).astype(int).to_numpy()
    assert (fitted.deviation.to_numpy() == ((n * x - total) ** 2).sum(1)[numbers]).all()
    assert np.allclose(np.abs(np.vstack(fitted.whitened)), np.abs(centred[numbers] @ vectors / np.sqrt(values)), atol=1e-9)
    assert np.allclose(np.vstack(fitted.explained), values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert fitted.identity_error.max() < 1e-9
    # A vector that is alone in its length has no direction to differ in.
    assert len(got[got.vec_id == 903].whitened.iloc[0]) == 0


def test_unsound_and_no_vectors(spark):
    rows = [(i, [float(i), float(-i * i), bad]) for i, bad in enumerate([0.0, 1.0, float("nan"), float("inf"), 2.5])]
    some = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(r.vec_id for r in some.collect()) == [0, 1, 4]
    assert whitening.by_component(some).where("component = 1").count() == 3
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
