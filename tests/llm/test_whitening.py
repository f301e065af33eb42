"""Whitening against dense linear algebra on small made-up vectors."""

import numpy as np
import pytest

from staffline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, place int"


def test_components_equal_those_of_the_whole_covariance(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(700, 90)) * np.geomspace(9, 0.3, 90) @ np.linalg.qr(draw.normal(size=(90, 90)))[0]
    rows = [(i, [float(c) for c in p], "x", 1) for i, p in enumerate(points)]
    odd = [(1000, None, "", 0), (1001, [1.0] * 89 + [None], "", 0), (1002, [float("nan")] * 90, "", 0),
           (1003, [float("-inf")] + [0.0] * 89, "", 0), (1004, [1.0, 2.0], "", 0), (None, rows[0][1], "", 0)]
    # Repeated rows don't weigh more.
    vectors = whitening.on_grid(spark.createDataFrame(rows + odd + rows[:300], SCHEMA).repartition(5), offset=1_000_000)
    model = whitening.fit(vectors, components=12)
    x = np.unique(np.floor(points.astype(np.float32).astype(float) * 64).astype(np.int64) + 1_000_000, axis=0)
    n, total = len(x), x.sum(0)
    centred = (x - total // n) - total % n / n
    values, dense = np.linalg.eigh(centred.T @ centred / n)
    values, dense = values[::-1], dense[:, ::-1]
    assert np.allclose(model.variances, values[:12], rtol=1e-12)
    assert np.abs(np.abs((model.vectors * dense[:, :12]).sum(0)) - 1).max() < 1e-12
    assert model.identity_error < 1e-10 and np.isclose(model.trace, values.sum(), rtol=1e-12)
    found = whitening.whiten(vectors, model).collect()
    assert len(found) == 12 * 1001
    first = [r for r in found if r.vec_id == 500]
    own = np.floor(np.array(rows[500][1], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    assert {r.deviation for r in first} == {int(((n * own - total) ** 2).sum())} and {r.n for r in first} == {n}
    expected = np.abs((own - total / n) @ dense[:, :12] / np.sqrt(values[:12]))
    assert np.allclose([abs(r.whitened) for r in sorted(first, key=lambda r: r.component)], expected, atol=1e-7)


@pytest.mark.parametrize("values", [[3.0] * 40, list(np.linspace(1, 2, 40)), [5.0, 5.0, 5.0, 1.0] + [0.0] * 36])
def test_eigenpairs_with_ties_and_without_gaps(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda q: matrix @ q, 40, 5)
    assert np.allclose(found, sorted(values)[::-1][:5], atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)


def test_deviations_beyond_64_bits(spark):
    middle = whitening.Centre(2**31, np.array([0, 0]), np.array([5, 7]))
    small, large = np.array([[1, 2]]), np.array([[3, 1]])
    assert middle.deviation(small * 0).to_pylist() == [74]
    assert middle.deviation(large).to_pylist() == [None]
    assert middle.deviation(np.array([[1, 0]])).to_pylist() == [(2**31 - 5) ** 2 + 49]


def test_few_or_no_directions(spark):
    for rows, components in (([], 0), ([(1, [1.0, 2.0], "", 0)] * 3, 0), ([(1, [], "", 0)], 0),
                             ([(i, [float(i), 2.0 * i, 5.0], "", 0) for i in range(9)], 1)):
        vectors = whitening.on_grid(spark.createDataFrame(rows, SCHEMA))
        assert whitening.whiten(vectors, whitening.fit(vectors)).count() == components * len(rows)
