"""Whitening against numpy's own eigenvectors. The vectors are drawn for these tests."""

import numpy as np
import pytest

from visitflow.llm.eigen import leading_eigenvectors
from visitflow.llm.whitening import whitened_vectors

SHAPE = "vec_id long, embedding array<double>, component string"


def matrices():
    draw = np.random.default_rng(2)
    for size in (1, 2, 3, 40):
        x = draw.normal(size=(3 * size, size))
        yield x.T @ x
    yield np.eye(20)
    yield np.zeros((4, 4))
    yield np.ones((30, 30))
    turn, _ = np.linalg.qr(draw.normal(size=(30, 30)))
    close = turn @ np.diag([5.0] * 10 + [5 + 1e-9] * 5 + [1.0] * 15) @ turn.T
    yield (close + close.T) / 2


def test_leading_eigenvectors():
    for matrix in matrices():
        values, vectors = leading_eigenvectors(matrix, 12)
        size = max(np.abs(matrix).max(), 1)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], atol=1e-12 * size)
        assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12 * size)
        assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)


def test_whitened_vectors(spark):
    x = np.random.default_rng(4).normal(size=(200, 6)) * [9, 5, 3, 2, 1, 1]
    x[50:90] = x[3]  # rows that repeat
    good = [(i % 190, row.tolist(), "a") for i, row in enumerate(x)] + [(None, [1.0] * 6, "a")]
    odd = [(500, None, "a"), (501, [None] * 6, "a"), (502, [float("inf")] * 6, "a"), (503, [1.0, 2.0], "a"), (504, [], "a")]
    found = whitened_vectors(spark.createDataFrame(good + odd, SHAPE), components=4, offset=1_000_000).toPandas()
    steps = np.floor(64 * np.array([r[1] for r in good])).astype(int)
    n = len(steps)
    assert len(found) == 4 * n and set(found.n) == {n}
    centred = steps - steps.mean(axis=0)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    exact = sorted(((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist())
    for k in range(4):
        mine = found[found.component == k + 1]
        assert np.allclose(mine.explained, values[-1 - k] / np.trace(covariance), rtol=1e-10)
        expected = np.abs(centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k]))
        assert np.allclose(np.sort(np.abs(mine.whitened)), np.sort(expected), atol=1e-9)
        assert sorted(int(d) for d in mine.deviation) == exact
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [2.0, 3.0], None)] * 3])
def test_tables_without_variance(spark, rows):
    assert whitened_vectors(spark.createDataFrame(rows, SHAPE)).count() == 0


def test_fewer_components_than_dimensions(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0], None) for i in range(10)]
    found = whitened_vectors(spark.createDataFrame(flat, SHAPE)).collect()
    assert {r.component for r in found} == {1} and abs(found[0].explained - 1) < 1e-12


def test_deviations_beyond_64_bits(spark):
    far = [(1, [0.0], None), (2, [2.0**40], None)]
    found = whitened_vectors(spark.createDataFrame(far, SHAPE)).collect()
    assert {int(r.deviation) for r in found} == {2**92}
