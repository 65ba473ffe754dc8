"""Token pieces against plain tokenization, and the packing's rules."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from clickweave.llm import packing

SCHEMA = "doc_id long, text string, part string, Length int"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def made_up_texts():
    draw = random.Random(8)
    words = ["the", "Straße,", "été", "ΌΣΟΣ", "don't", "x" * 300, "a1b2!", "…", "<|endoftext|>", "İ", "é", "a\xa0b", "c\x1cd", "end...", "q?!" * 5]
    texts = [None, "", " \n", *words]
    return texts + [" ".join(draw.choices(words[:5] + words[6:], k=draw.randint(1, 300))) for _ in range(150)] + ["same text here"] * 90


def check(spark, texts, capacity):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=capacity, with_ids=True).collect()
    plain, pieces = Tokenizer.from_file(FILE), {}
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), capacity)):
            pieces[i, n] = (at, ids[at:at + capacity])
    assert len(got) == len(pieces)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        start, ids = pieces[r.doc_id, r.piece]
        assert (r.start, r.length, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= 1.05 * math.ceil(sum(ends.values()) / capacity) + 1


def test_pieces_and_sequences(spark):
    check(spark, made_up_texts(), 512)


def test_long_texts_are_cut_and_equal_lengths_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RUN_LENGTH", 10)
    monkeypatch.setattr(packing, "BLOCK_CHARS", 500)
    check(spark, made_up_texts(), 64)


def test_plan_uses_every_piece_once():
    draw = np.random.default_rng(9)
    for capacity in (1, 7, 100, 600):
        counts = np.zeros(capacity + 1, np.int64)
        np.add.at(counts, np.minimum(draw.geometric(3 / (capacity + 2), 3000), capacity), 1)
        used = Counter()
        for pattern, n in packing.packing_plan(counts):
            assert n > 0 and sum(pattern) <= capacity
            for size in pattern:
                used[size] += n
        assert used == {size: n for size, n in enumerate(counts.tolist()) if n}


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
