"""Whitened vectors against numpy's eigenvectors."""

import numpy as np
import pytest

from trailmetrics.llm import whitening


def matrices():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    return [np.diag([3.0, 3, 3, 1, 0]), np.cov(rng.normal(size=(20, 90))), np.ones((4, 4)), np.eye(1), turn @ np.diag([4.0, 4, 4, 4, 1, 1, 1, 0.5]) @ turn.T]


@pytest.mark.parametrize("matrix", matrices(), ids=len)
def test_leading_eigenvectors_with_repeated_eigenvalues(matrix):
    values, vectors = whitening.leading_eigen(matrix, len(matrix))
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_whitened_rows_are_centred_and_uncorrelated(spark):
    # one direction without variance, repeated rows, and vectors that take no part
    x = np.random.default_rng(3).integers(-50, 50, (40, 5)) + 1_000_000
    x[:, 4] = 7
    rows = [(n, v.tolist(), 0) for n, v in enumerate(np.vstack([x, x[:3]]))]
    odd = [(90, None, 0), (91, [1, None, 3, 4, 5], 0), (92, [1, 2], 0), (93, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, whitening int")
    found = sorted(whitening.whiten(frame, 8).collect())
    assert [r["vec_id"] for r in found] == list(range(43)) and found[0]["vector"] == rows[0][1]
    all_x = np.vstack([x, x[:3]])
    assert [r["whitening"]["deviation"] for r in found] == ((43 * all_x - all_x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened = np.array([r["whitening"]["whitened"] for r in found])
    assert whitened.shape == (43, 4) and np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(all_x.T, bias=True))[::-1]
    assert found[0]["whitening"]["explained"] == pytest.approx(values[:4] / values.sum()) and found[0]["whitening"]["identity_error"] < 1e-9
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id = 1")).first()["whitening"]["whitened"] == []
