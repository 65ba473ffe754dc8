"""Whitening against numpy over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from clickweave.llm import whitening

SCHEMA = "vec_id long, embedding array<long>, Whitened string, n int"


def whole_vectors():
    draw = np.random.default_rng(5)
    mixed = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 100 + 100_000
    x = np.floor(mixed).astype(int)
    x[::3] = x[0]  # a third of all rows is one vector
    return x


@pytest.mark.parametrize("by_count", [True, False])
def test_equals_numpy(spark, by_count):
    x = whole_vectors()
    odd = [(1000, None), (1001, []), (1002, [1, None, 2, 3, 4, 5])]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + [(i, v, "x", 1) for i, v in odd]
    got = sorted(whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4, by_count=by_count).collect())
    assert [r.vec_id for r in got] == list(range(len(x)))
    fit = x if by_count else np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - mean) @ axes[:, :4] / np.sqrt(values[:4])
    white = np.array([r.whitened for r in got])
    sign = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white * sign, expected, atol=1e-8)
    assert np.allclose(got[0].explained, values[:4] / values.sum())
    assert {r.n for r in got} == {len(fit)}
    assert got[0].identity_error < 1e-9
    n, sums = len(fit), fit.sum(axis=0).tolist()
    for r in got:
        assert int(r.deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(x[r.vec_id], sums, strict=True))


def test_rows_per_component(spark):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(whole_vectors())]
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 300 * 6
    assert {r.component for r in got} == {1, 2, 3, 4, 5, 6}


def test_fractions_lengths_and_vectors_without_spread(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, [1.5, 1.0]), (2, [1.5, 1.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [7.0]), (6, [-7.0, 0.0, 1.0]), (None, [0.5, 2.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    by_size = {}
    for r in got:
        by_size.setdefault(r.n, []).append(r)
        assert r.deviation is None
    assert sorted(r.vec_id for r in by_size[1]) == [5, 6]
    assert all(r.whitened == [] and r.identity_error is None for r in by_size[1])
    assert len(by_size[4]) == 4
    assert {len(r.whitened) for r in by_size[4]} == {2}


def test_deviation_beyond_a_long(spark):
    far = 3_000_000_000
    rows = [(1, [far, 0], "x", 1), (2, [-far, 1], "x", 1)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {int(r.deviation) for r in got} == {(2 * far) ** 2 + 1}
    assert [r.deviation for r in whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()] == [None, None]


def test_empty_table(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
