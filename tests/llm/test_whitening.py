"""Whitening against NumPy's eigenvectors."""

import numpy as np
import pytest

from odoframe.llm import bidiagonal, whitening


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(90, 30)), np.random.default_rng(2).normal(size=(90, 12)) * np.logspace(0, -10, 12),
    np.eye(7), np.diag([3.0, 3, 2, 2, 1]), np.random.default_rng(3).normal(size=(20, 2)) @ np.ones((2, 6)), np.zeros((4, 4)), np.ones((3, 1))])
def test_directions_are_singular_vectors(matrix):
    width = matrix.shape[1]
    factor = np.linalg.qr(np.vstack([matrix, np.zeros((width, width))]), mode="r")
    found = bidiagonal.leading_directions(factor, 4)
    values = np.linalg.svd(matrix, compute_uv=False)
    count = min(4, int((values > 1e-12 * max(values.max(), 1)).sum()))
    np.testing.assert_allclose(np.sqrt(found.squares), values[:count], rtol=1e-12)
    np.testing.assert_allclose(found.vectors.T @ found.vectors, np.eye(count), atol=1e-12)
    np.testing.assert_allclose(matrix.T @ (matrix @ found.vectors), found.vectors * found.squares, atol=1e-11 * max(values.max() ** 2, 1))
    assert found.total == pytest.approx((matrix ** 2).sum())


def test_whitening_matches_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.2]]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [*enumerate(vectors * 2), *((1000 + i, v) for i, v in enumerate(odd)), (None, vectors[0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4), 3).toPandas()
    steps = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = np.abs((steps - steps.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    assert len(found) == 3 * 121 and (found.n == 60).all() and found.identity_error.max() < 1e-12
    for i in range(120):
        own = found[found.id == i].sort_values("component")
        np.testing.assert_allclose(own.whitened.abs(), expected[i % 60], atol=1e-10)
        np.testing.assert_allclose(own.explained, values[::-1][:3] / values.sum(), rtol=1e-10)
        assert int(own.deviation.iloc[0]) == int(((60 * steps[i % 60] - steps.sum(0)) ** 2).sum())


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect() == []
