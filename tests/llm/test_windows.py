"""Window packing: every token once, in order, and no padding but by rule."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm import windows
from clickweave.llm.packing import TOKENIZER_FILE

SCHEMA = "doc_id long, text string, Start string, ids int"


def made_up_texts():
    draw = random.Random(11)
    words = ["the", "Straße,", "été", "don't", "x" * 300, "a1b2!", "…", "<|endoftext|>", "end..."]
    texts = [None, "", " \n", *words, "same text here", "same text here"]
    return texts + [" ".join(draw.choices(words[:4], k=int(draw.expovariate(1 / 60)))) for _ in range(400)] + ["long " * 5000]


@pytest.mark.parametrize(("capacity", "most"), [(512, 8), (64, 1), (100, 3)])
def test_every_token_in_one_place(spark, capacity, most, monkeypatch):
    monkeypatch.setattr(windows, "ROWS", 50)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = windows.pack_windows(docs, capacity=capacity, open_windows=most, with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    of_doc, of_sequence = defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(of_doc[r.doc_id])
        assert r.length == len(r.ids) > 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        of_doc[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert of_doc[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    assert {r.doc_tokens - len(of_doc[r.doc_id]) for r in got} == {0}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == of_sequence[r.sequence_id]
        of_sequence[r.sequence_id] += r.length
    assert all(n == capacity or (n < capacity and n & (n - 1) == 0) for n in of_sequence.values())
    assert sum(n < capacity for n in of_sequence.values()) <= capacity.bit_length()


def test_windows_place_best_fit():
    open_windows = windows.OpenWindows(10, 2)
    for name, size in (("a", 6), ("b", 7), ("c", 3), ("d", 5), ("e", 23)):
        open_windows.place(name, np.arange(size))
    # c fills b's window; d does not fit beside a and opens another; e fills two whole windows, and
    # its last three tokens fit best beside a.
    placed = [(key, start, len(ids), window, offset) for key, start, ids, _, window, offset in open_windows.done]
    assert placed == [("b", 0, 7, 1, 0), ("c", 0, 3, 1, 7), ("e", 0, 10, 3, 0), ("e", 10, 10, 4, 0)]
    assert [(room, [p[0] for p in pieces]) for room, _, pieces in open_windows.open] == [(1, ["a", "e"]), (5, ["d"])]
    open_windows.place("f", np.arange(6))  # no window has room: the fullest takes the first token, the rest fits beside d
    assert [(p[0], p[1], len(p[2])) for p in open_windows.done[4:]] == [("a", 0, 6), ("e", 20, 3), ("f", 0, 1), ("d", 0, 5), ("f", 1, 5)]
    assert open_windows.open == []


def test_empty_table(spark):
    assert windows.pack_windows(spark.createDataFrame([], SCHEMA)).collect() == []
