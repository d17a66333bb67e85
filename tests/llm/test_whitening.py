"""Whitening against covariances from whole matrices."""

import math

import numpy as np
import pytest

from staffline.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<double>"


def result(spark, rows, **options):
    out = {}
    for r in whiten(spark.createDataFrame(rows, COLUMNS), **options).collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_against_whole_matrices(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist()) for i in range(200)]
    found = result(spark, rows)
    assert len(found) == 500 and all(len(r) == 4 for r in found.values())

    x = np.unique(np.floor(256 * points).astype(int), axis=0)
    spread, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    sums = x.sum(axis=0)
    signs = {}
    for i, vector in rows:
        mine = np.floor(256 * np.array(vector)).astype(int)
        for component, r in found[i].items():
            expected = (mine - x.mean(axis=0)) @ axes[:, -component] / math.sqrt(spread[-component])
            sign = signs.setdefault(component, np.sign(expected * r.whitened))
            assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
            assert r.explained == pytest.approx(spread[-component] / spread.sum())
            assert r.n == len(x) and r.identity_error < 1e-9
            assert int(r.deviation) == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(mine, sums))


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
        (6, [1.0, 2.0]), (7, [2.0, 2.0]), (7, [2.0, 2.0]), (8, [1.0, 2.0, 3.0]),
    ]
    found = whiten(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(6, 1), (6, 2), (7, 1), (7, 1), (7, 2), (7, 2), (8, 1), (8, 2), (8, 3)]
    first = {r.vec_id: r for r in found if r.component == 1}
    assert abs(first[6].whitened) == abs(first[7].whitened) == pytest.approx(1) and first[6].explained == 1
    assert first[8].whitened is None and first[8].explained == 0 and first[8].n == 1
    assert all(r.whitened is None for r in found if r.vec_id == 6 and r.component == 2)
    assert whiten(spark.createDataFrame([], COLUMNS)).collect() == []


def test_large_values_stay_exact(spark):
    rows = [(1, [2.0**40, 1.0]), (2, [-(2.0**40), 3.0]), (3, [0.5, 2.0])]
    found = result(spark, rows)
    x = [[int(256 * c) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    for (i, _), mine in zip(rows, x):
        assert int(found[i][1].deviation) == sum((3 * a - s) ** 2 for a, s in zip(mine, sums))
    clashing = spark.createDataFrame([(1, [1.0], 5, [2]), (2, [2.0], 6, [3])], COLUMNS + ", key int, x array<int>")
    assert whiten(clashing).count() == 2
