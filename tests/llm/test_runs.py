"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from clickweave.llm import runs

SCHEMA = "doc_id long, text string, runs string, Collapsed int"


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    """Each period in turn: stretches in which words that far apart are equal."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length, i0, start = i - start + period, start, None
                if length >= max(least, 2 * period):
                    found.setdefault((i0, length), period)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list, found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_all_runs_of_random_words():
    draw = random.Random(3)
    for _ in range(400):
        letters = draw.choice(["ab", "abc", "aab"])
        words = [draw.choice(letters) for _ in range(draw.randint(0, 60))]
        if draw.random() < 0.6:  # with a repeated passage, itself repetitive
            part = draw.choices(letters, k=draw.randint(1, 9)) * draw.randint(1, 3) + draw.choices(letters, k=draw.randint(0, 3))
            words[len(words) // 2:len(words) // 2] = part * draw.randint(2, 5)
        for least in (2, 12):
            got = runs.find_runs(np.array([ord(w) for w in words], np.int64), least)
            assert list(zip(*(c.tolist() for c in got), strict=True)) == every_run(words, least)


def test_texts_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_CHARS", 300)
    draw = random.Random(4)
    texts = [None, "", " \n\t ", "ha " * 40, "\x1fa b " * 9, "a\xa0b " * 12, "x", "one two three four " * 3 + "one two", "ha " * 40]
    texts += [" ".join(draw.choices("abc", k=draw.randint(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id or 0: r for r in runs.periodic_runs(docs).collect()}
    report = {r.doc_id or 0: r for r in runs.run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        expected = every_run(words, 12)
        assert [tuple(r) for r in got[i].runs] == expected
        assert got[i].collapsed == collapse(words, expected)
        best = max(expected, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert (report[i].start, report[i].length, report[i].period) == (best or (None,) * 3)
        assert report[i].exponent_milli == (best and 1000 * best[1] // best[2])
        assert report[i].collapsed_sha256 == hashlib.sha256(got[i].collapsed.encode()).hexdigest()
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in expected)
        assert report[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_long_text_with_a_long_period(spark):
    words = [str(i) for i in range(30_000)] * 2 + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words), "", 0)], SCHEMA)
    row = runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 30_000)]
    assert row.collapsed == " ".join(words[:30_000] + ["end"])


def test_empty_table(spark):
    assert runs.run_report(spark.createDataFrame([], SCHEMA)).collect() == []
