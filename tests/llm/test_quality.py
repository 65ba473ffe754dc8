"""Quality measurements and bits against a plain reading of the texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickweave.llm import quality

SCHEMA = "doc_id long, text string, m string, Failed int"


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    draw = random.Random(2)
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "a b", "a b c a b c", "a a a a", "x\n\nx\n x\n\nx", "é ü 𝒳y #*$%&|<>"]
    for n in (60, 300, 5_000):
        texts.append("".join(draw.choice(["a", "b", "é", "in"]) + draw.choice([" ", "  ", "\n", "\t"]) for _ in range(n)))
        texts.append(" ".join(str(draw.random()) for _ in range(n)))
    return texts + ["buy now!! " * 80, "word " * 60]


def test_measurements_and_verdicts(spark):
    texts = made_up_texts()
    ledger = quality.rule_ledger(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA))
    rows = {r.doc_id: r for r in ledger.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert (r.failed & quality.BASE.mask > 0) == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_policy_keeps_rows_unchanged(spark):
    draw = random.Random(4)
    good = " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(80))
    df = spark.createDataFrame([(1, good, "x", 2), (1, good, "x", 2), (2, "short", "x", 1), (None, good, None, None), (3, None, "x", 1)], SCHEMA)
    assert sorted(quality.keep_good(df).collect(), key=str) == sorted(df.where("length(text) > 5").collect(), key=str)
    assert quality.keep_good(df.limit(0)).collect() == []


def test_ablation_counts_documents_that_one_rule_refuses(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (6,)], "failed long")
    got = {(r.policy, r.rule): (r.failing, r.refused_by_it_alone) for r in quality.ablation(ledger, [quality.BASE, quality.STRICT]).collect()}
    assert got["base", "few_words"] == (3, 2)
    assert got["base", "repeated_words"] == (2, 1)  # the row with bits 2 and 4 counts: 4 is not part of this policy
    assert got["strict", "repeated_words"] == (2, 0)
    assert got["strict", "symbols"] == (2, 1)
