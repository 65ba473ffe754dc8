"""Near-duplicate components against a brute-force search over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from clickweave.llm import simhash

SCHEMA = "doc_id long, text string, Fingerprint string, entry int, turn int"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def made_up_rows():
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    texts = [None, "", " \n\t", "One", "one", "one two", "x\x0by\x1fz"]
    for _ in range(25):
        base = [word() for _ in range(draw.randint(3, 400))]
        for _ in range(draw.randint(1, 6)):  # near copies: a word or two changed
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [(i + 5, t, "x", None, 1) for i, t in enumerate(texts)]


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    assert {k: r.component_id for k, r in got.items()} == brute_components(prints)


def test_long_text_is_counted_in_pieces(monkeypatch):
    text = " ".join(str(i * i) for i in range(500))
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_large_entries_give_the_same_components():
    draw = np.random.default_rng(3)
    # A ball of fingerprints around one centre, and a far one.
    own = np.uint64(0xABCDEF0123456789) ^ np.bitwise_or.reduce(
        np.uint64(1) << draw.integers(0, 64, (300, 2)).astype(np.uint64), axis=1)
    own = np.unique(np.append(own, np.uint64(5)))
    keys, prints = [], []
    for f in own.tolist():
        for half, value in enumerate((f >> 32, f & 0xFFFFFFFF)):
            for bit in range(32):
                keys.append((half * 32 + bit) << 32 | value & ~(1 << bit))
                prints.append(f)
    order = np.argsort(np.array(keys, np.uint64), kind="stable")
    a, b = simhash.links_within(np.array(keys, np.uint64)[order], np.array(prints, np.uint64)[order])
    assert (np.bitwise_count(a ^ b) <= 3).all()
    least = {f: f for f in own.tolist()}
    for _ in range(len(own)):
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            least[x] = least[y] = min(least[x], least[y])
    assert least == brute_components({f: f for f in own.tolist()})


def test_crowded_entries_are_split_without_losing_links(spark):
    """Fingerprints that agree in one half and crowd its entries; some are linked."""
    draw = np.random.default_rng(5)
    own = set()
    for half in (0, 32):
        for centre in draw.integers(0, 1 << 32, 60).tolist():
            near = [centre ^ sum(1 << b for b in draw.choice(32, n, replace=False).tolist()) for n in (0, 1, 2, 3, 3)]
            own |= {x << half | (0x89ABCDEF ^ int(draw.integers(0, 2)) << 7) << (32 - half) for x in near}
    signed = {f: f - (1 << 64) if f >> 63 else f for f in own}
    prints = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    crowded = simhash.compared(simhash.entries(prints), 50).where("b IS NULL")
    assert crowded.groupBy("entry").count().where("count < 50").isEmpty() and not crowded.isEmpty()
    expected = brute_components({f: f for f in own})
    for most in (50, simhash.CROWDED):
        least = {f: f for f in own}
        pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(prints, most).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
        before = None
        while before != least:
            before = dict(least)
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        assert least == expected


def test_one_document_of_each_component_stays(spark):
    text = "the quick brown fox jumps over the lazy dog " * 5
    rows = [(3, text, "a", 1, 1), (2, text, "b", 1, 1), (2, text, "b", 1, 1), (7, "quite another text", "c", 1, 1),
            (None, "no key", None, None, None), (None, "no key", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 2, 7]


def test_texts_that_share_a_key_or_have_none_are_judged_by_themselves(spark):
    text = "the quick brown fox jumps over the lazy dog " * 5
    rows = [(1, text, "a", 1, 1), (2, text, "a", 1, 1), (2, "a text of its own", "b", 1, 1), (None, text, "c", 1, 1),
            (None, "no key", "d", 1, 1), (None, "no key", "d", 1, 1), (None, "nor has this one a key", "e", 1, 1)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "no key"), (0, "nor has this one a key"), (1, text), (2, "a text of its own")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []
