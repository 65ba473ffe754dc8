"""The stages one after the other, over made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from clickweave.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    draw = random.Random(14)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    rows = []
    for i in range(60):
        text = " ".join(word() for _ in range(draw.randint(60, 200)))
        rows.append((i, text, "en", draw.choice(["a", "b", None])))
    rows.append((60, rows[0][1], "en", "a"))  # a copy
    rows.append((61, rows[1][1] + " token=abcdef123456", None, "b"))  # a near copy with an invented credential
    rows.append((62, "secret: zyxwvut987 " + " ".join(word() for _ in range(100)), "en", "a"))
    rows += [(63, "too short", "en", "a"), (64, None, None, None), (65, "again " * 200, "en", "b")]
    return [(*r, len(r[1] or "")) for r in rows]


def test_each_stage_takes_effect(spark, scratch):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        kept[name] = [r.doc_id for r in docs.collect()]
    assert set(kept["quality rules"]) == set(range(63))
    assert set(kept["near duplicates"]) == set(range(63)) - {60, 61}
    assert sorted(kept["secrets"]) == sorted(kept["near duplicates"])
    assert docs.where("text like '%zyxwvut987%'").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.where("piece = 0").count() == len(kept["source mix"])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = Counter((*plain.encode(r.text, add_special_tokens=False).ids, packing.END_ID) for r in docs.collect())
    assert Counter(tuple(r.ids) for r in packed.collect()) == want  # no text here exceeds a sequence
    assert corpus_pipeline.run(spark, scratch).count() == packed.count()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
