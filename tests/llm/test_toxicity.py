"""Held-out accuracy on made-up documents, in which a few invented words play
the part of insults."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import toxicity

SCHEMA = "doc_id long, text string, Score string, toxic int"
INSULTS = ["grobnik", "vlastur", "zwimpel", "quorgax"]


def made_up_documents(n, seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["ba", "te", "lo", "mi", "san", "er", "un", "di"]) for _ in range(draw.randint(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(draw.randint(5, 120))], i % 4 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", ",", "er", "s."]))
        rows.append((" ".join(words).capitalize(), toxic))
    return rows


@pytest.fixture(scope="module")
def model():
    return toxicity.fit(*map(list, zip(*made_up_documents(900, 1), strict=True)))


def test_held_out_documents(model):
    texts, toxic = zip(*made_up_documents(400, 2), strict=True)
    found = model.texts(pa.array(texts)) >= toxicity.THRESHOLD
    assert found[np.array(toxic)].mean() > 0.95 and found[~np.array(toxic)].mean() < 0.02


def test_disguised_insults_and_long_texts(model):
    clean = "bate lomi san " * 3
    texts = [f"{clean} {x} {clean}" for x in ("g.r.o.b.n.i.k", "vla-stur", "z w i m p e l", "QUORGAX!")]
    texts.append("bate lomi " * 50_000 + "vlastur")
    assert (model.texts(pa.array(texts)) >= toxicity.THRESHOLD).all()
    # An insult's letters inside a long clean word are no insult.
    clean_ones = [clean, "", " ", "a b c d e f g", "lo" * 5000, "\U0001f600 123", "lo" * 40 + "quorgax" + "mi" * 40]
    assert (model.texts(pa.array(clean_ones)) < toxicity.THRESHOLD).all()


def test_spelled_out_insults_count_for_their_own_text(model):
    texts = ["bate lomi s", "z w i m p e l", "", "a bate", "lomi"]
    assert (model.texts(pa.array(texts)) >= toxicity.THRESHOLD).tolist() == [False, True, False, False, False]
    assert model.texts(pa.array(texts)).tolist() == [model.texts(pa.array([t]))[0] for t in texts]


def test_scores_of_a_table(spark, model, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 10)
    rows = [(1, "you vlastur", "x", 1), (1, "you vlastur", "x", 1), (2, None, None, None), (None, "", "x", 0), (4, "bate", "x", 0)]
    got = toxicity.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted((r.doc_id or 0, r.score >= 0.7) for r in got) == [(0, False), (1, True), (1, True), (2, False), (4, False)]
    assert all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "you vlastur", "x", 1), (2, None, "x", 1)], SCHEMA)
    assert toxicity.sample_labelled(docs, docs.limit(0)).collect() == []
    assert toxicity.fit([], []).texts(pa.array(["some text", ""])).max() < 0.7
    assert len(toxicity.sample_labelled(docs, docs).collect()) == 1


def test_kernel_equals_a_listing_of_subsequences():
    """Each three letters at most three steps apart count 0.6 for each step."""
    def listing(word):
        marked, found = f"\x02{word}\x03", {}
        for i, j, k in itertools.combinations(range(len(marked)), 3):
            if j - i <= 3 and k - j <= 3 and all(c.isalpha() or c < " " for c in (marked[i], marked[j], marked[k])):
                found.setdefault((marked[i], marked[j], marked[k]), []).append(0.6 ** (k - i))
        return found, math.sqrt(1e-9 + sum(w * w for each in found.values() for w in each))

    words = ["grobnik", "gro-bnik", "g.r.o.b", "robin", "a", "ab", "banana", "1234", "gr0bnik"]
    got = toxicity.Subsequences("abcdefghijklmnopqrstuvwxyz").likeness(words, words)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            (x, n), (y, m) = listing(a), listing(b)
            assert got[i, j] == pytest.approx(sum(sum(x[s]) * sum(y[s]) for s in x.keys() & y.keys()) / n / m, rel=1e-4, abs=1e-5)


def test_insults_late_in_words_and_in_other_scripts():
    """Sentences of made-up characters without blanks, some with a made-up insult."""
    draw = random.Random(6)
    letters = [chr(0x4E00 + 37 * i) for i in range(60)]
    insult = "\u9f8d\u9f9c\u9ece\u9ed1\u9f13\u9f3b"

    def documents(n):
        for i in range(n):
            text = [draw.choice(letters) for _ in range(draw.randint(60, 200))]
            if i % 4 == 0:
                text[draw.randrange(40, len(text)):0] = insult
            yield "".join(text), i % 4 == 0

    model = toxicity.fit(*map(list, zip(*documents(700), strict=True)))
    texts, toxic = zip(*documents(200), strict=True)
    found = model.texts(pa.array(texts)) >= toxicity.THRESHOLD
    assert found[np.array(toxic)].mean() > 0.9 and found[~np.array(toxic)].mean() < 0.05
