"""Nearest vectors against scores of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from clickweave.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, Width string"


def whole(vector):
    if not vector or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def check(spark, rows, every=3):
    index = vectors.build_index(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = vectors.nearest(index, index.where(f"id % {every} = 0")).collect()
    exact = {r.id: r.exact for r in index.collect()}
    assert exact == {r[0]: whole(r[1]) for r in rows if whole(r[1])}
    want = []
    for q in (i for i in exact if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], x, strict=True)), i) for i, x in exact.items() if i != q and len(x) == len(exact[q]))
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def made_up_vectors(n=400, size=8):
    draw = random.Random(7)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(size)], 1, "x") for i in range(n)]
    rows += [(n + i, list(rows[3][1]), 1, "x") for i in range(50)]  # ties
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.0] * size, [1.0, 2.0], [3.0, -1.0]]
    return rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)]


def test_scores_match_all_pairs(spark):
    check(spark, made_up_vectors())


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vectors, "ROWS", 16)
    monkeypatch.setattr(vectors, "COLUMNS", 3)
    check(spark, made_up_vectors(120))


def test_very_large_components(spark):
    rows = made_up_vectors(60, 2) + [(2000 + i, v, 1, "") for i, v in enumerate([[70_000.0, 0.0], [-1e7, 2.0], [1e7, 1.0], [65_536.0, -1.0], [0.0, 9e4]])]
    check(spark, rows)
    with pytest.raises(Exception, match="too large"):
        vectors.build_index(spark.createDataFrame([(1, [1e30], 1, "")], SCHEMA))


def test_fewer_candidates_than_asked_for(spark):
    check(spark, [(0, [1.0, 0.5], 1, ""), (3, [0.1, 9.0], 1, ""), (4, [1.0, 0.5], 1, "")])


def test_empty_table(spark):
    check(spark, [])
