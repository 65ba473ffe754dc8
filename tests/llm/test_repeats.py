"""Removed bytes against a count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from clickweave.llm import repeats
from clickweave.runtime import shared_root

SCHEMA = "doc_id long, text string, blob string, Ranges int"


def plain(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest()))
    return out


def made_up_texts():
    draw = random.Random(11)
    prose = lambda n: "".join(draw.choice("abcdeé \n") for _ in range(n))
    passage, other = prose(450), prose(900)
    texts = [None, "", "short", prose(399), "a" * 1500, "b" + "a" * 700 + "c", "ab" * 600, "aab" * 300 + "b", prose(3000)]
    texts += [prose(draw.randint(0, 900)) + passage + prose(draw.randint(0, 900)) for _ in range(12)]
    texts += [prose(100) + other[:draw.randint(300, 900)] + prose(50) for _ in range(8)]
    near = list(other)
    near[450] = "#"
    return [*texts, other, other, "".join(near), passage[:400], passage[1:400], prose(10) * 3 + passage + passage]


@pytest.mark.parametrize("way", ["suffixes", "strings", "small blocks"])
def test_removed_bytes_match_a_count_of_all_strings(spark, monkeypatch, way):
    if way == "strings":
        monkeypatch.setattr(repeats, "MOST_SEGMENTS", 0)
    if way == "small blocks":
        monkeypatch.setattr(repeats, "BLOCK_BYTES", 1000)
    texts = made_up_texts()
    got = repeats.remove_repeats(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain(texts)))


def test_suffix_order():
    draw = np.random.default_rng(12)
    for letters in (1, 2, 5):
        size = draw.integers(1, 60, 20)
        data = draw.integers(97, 97 + letters, size.sum()).astype(np.uint8)
        ends = np.cumsum(size)
        room = np.repeat(ends, size) - np.arange(len(data))
        order = repeats.two_stage_order(data, np.arange(len(data)), room)
        suffixes = [data[i:i + room[i]].tobytes() for i in order.tolist()]
        assert len(order) == len(data) and suffixes == sorted(suffixes)


def test_text_left_and_rows_without_key(spark):
    passage = "".join(random.Random(13).choice("xyz ") for _ in range(500))
    rows = [(None, f"é{passage}a", None, None), (None, f"b{passage}é", None, None), (1, "tiny", "", 1), (1, "tiny", "", 1)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), with_text=True).collect()
    assert sorted(r.text for r in got) == ["bé", "tiny", "tiny", "éa"]


def test_working_tables_are_deleted(spark):
    root = Path(shared_root(spark), "clickweave", "llm")
    before = set(root.glob("segment*/*"))
    copies = "".join(random.Random(14).choice("xyz ") for _ in range(900))
    result = repeats.remove_repeats(spark.createDataFrame([(1, copies, "", 1), (2, copies, "", 1)], SCHEMA))
    assert set(root.glob("segment*/*")) == before
    assert [r.n_removed for r in result.collect()] == [900, 900]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
