"""Source targets against repeated resharing, and copies against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

from clickweave.llm import mixing

SCHEMA = "doc_id long, text string, source string, Size string, target int"


def reshared(sizes: dict, weights: dict) -> dict:
    """Share by weight, cut at twice a source's size, share the excess again."""
    total, target, rest = 1.5 * sum(sizes.values()), {}, set(sizes)
    while rest:
        unit = total / sum(weights[s] for s in rest)
        full = {s for s in rest if unit * weights[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in rest}
        target |= {s: 2.0 * sizes[s] for s in full}
        total, rest = total - sum(2 * sizes[s] for s in full), rest - full
    return target


def check(spark, rows):
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
        longest[source] = max(longest[source], len((text or "").split()))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) <= 1e-6 * targets[r.source]
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s] + 1e-3 * targets[s]
    return sorted((str(r) for r in got))


def test_targets_are_met(spark):
    draw = random.Random(5)
    rows = [(i, "w " * int(draw.paretovariate(1.2) * 10), draw.choice(["a", "a", "a", "b", "c", "Z", "é", None, "d"]), "x", i) for i in range(1500)]
    rows += [(None, "w w", "a", None, None), (3, None, "b", None, None), (3, None, "b", None, None), (9, "", "empty", None, None)]
    assert check(spark, rows) == check(spark, list(reversed(rows)))


def test_many_copies_are_rounded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_LENGTH", 50)
    check(spark, [(i, "w " * 7, "a" if i % 3 else "b", "x", i) for i in range(3000)] + [(i, "w", "c", "", 0) for i in range(40)])


def test_documents_are_repeated_whole(spark):
    rows = [(i, "w " * (i + 1), "a" if i % 2 else "b", "x", i) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.repeat_documents(df)
    assert got.columns == df.columns
    want = {r.doc_id: r.copies for r in mixing.mix(df).collect() if r.copies}
    assert {r[0]: r[1] for r in got.groupBy("doc_id").count().collect()} == want


def test_texts_without_a_key_meet_the_targets(spark):
    rows = [(None if i % 3 else 5, f"{i} " + "w " * (i % 9 + 1), "abc"[i % 3 - 1], "x", i) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    targets = {r.source: r.target for r in mixing.mix(df).collect()}
    taken = dict.fromkeys(targets, 0)
    for r in mixing.repeat_documents(df).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty).collect() == [] and mixing.repeat_documents(empty).collect() == []
