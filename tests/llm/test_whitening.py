"""Whitening against the eigenvectors of a plain covariance, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from ordermart.llm import whitening

SHAPE = "vec_id long, embedding array<float>, component string, x string"


@pytest.mark.parametrize("kind", ["random", "equal values", "few directions", "diagonal", "single"])
def test_components_are_eigenvectors(kind):
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(50, 12))
    matrix = {
        "random": rows.T @ rows,
        "equal values": np.eye(12) * 3 + np.diag([1e-12] * 4 + [0] * 8),
        "few directions": rows[:2].T @ rows[:2],
        "diagonal": np.diag(np.arange(12.0)),
        "single": np.array([[4.0]]),
    }[kind]
    values, vectors = whitening.leading_components(matrix, 4)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(values)]
    assert len(values) == {"few directions": 2, "single": 1}.get(kind, 4)
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= 1e-11 * values.max()


def test_whitened_vectors_match_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [1e30] * 6, [1.0] * 5]
    vectors += vectors[:40] + [vectors[0]] * 50
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SHAPE).repartition(3), 4).collect()
    assert len(found) == 4 * len(vectors)

    x = {i: [math.floor(c * 256) for c in v] for i, v in enumerate(vectors)}
    distinct = [list(v) for v in {tuple(v) for v in x.values()}]
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for r in found:
        value, direction = values[-r.component], directions[:, -r.component]
        expected = (np.array(x[r.vec_id]) - np.array(sums) / n) @ direction / math.sqrt(value)
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert (r.n, int(r.deviation)) == (n, sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums)))
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9
    assert len({r.vec_id for r in found}) == len(vectors)


def test_equal_or_missing_vectors_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
