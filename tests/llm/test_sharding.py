"""Balance and stability of the lookup table, and placement of rows."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from clickweave.llm import sharding

SCHEMA = "doc_id long, text string, slot int, Shard string"


def test_shards_own_equal_shares_whatever_their_order():
    names = [f"s{i}" for i in range(10)]
    owners = sharding.lookup_table(names, 1009)
    counts = Counter(owners)
    assert max(counts.values()) - min(counts.values()) <= 1
    turned = names[::-1]
    assert [turned[i] for i in sharding.lookup_table(turned, 1009)] == [names[i] for i in owners]


def test_few_slots_move_when_a_shard_leaves():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    stayed = [(a, b) for a, b in zip(before, after, strict=True) if a != 9]
    assert sum(a != b for a, b in stayed) < 0.2 * len(stayed)


def test_table_equals_a_plain_fill():
    """Every shard lists all slots by preference; in turn, each takes its first free one."""
    names, size = [f"s{i}" for i in (3, 1, 12, 7)], 31
    lists = {}
    for name in names:
        start, step = xxhash.xxh64_intdigest(name, seed=1) % size, xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1
        lists[name] = [(start + turn * step) % size for turn in range(size)]
    owner = {}
    while len(owner) < size:
        for name in sorted(names):
            slot = next((s for s in lists[name] if s not in owner), None)
            if slot is not None:
                owner[slot] = name
    assert [names[i] for i in sharding.lookup_table(names, size)] == [owner[s] for s in range(size)]


@pytest.mark.parametrize(("names", "size"), [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        sharding.lookup_table(names, size)


def test_rows_with_equal_keys_share_a_shard(spark, scratch):
    rows = [(i % 500 if i % 7 else None, "t", 1, "x") for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sharding.assign_shards(df, ["doc_id"], ["a", "b", "c"], 101).collect()
    assert len(got) == 2000
    assert all(len({r.shard for r in got if r.doc_id == key}) == 1 for key in {r.doc_id for r in got})
    sharding.write_shards(df, f"{scratch}/out", ["doc_id"], ["a", "b", "c"], 101)
    back = spark.read.parquet(f"{scratch}/out")
    assert back.select(df.columns).exceptAll(df).isEmpty() and back.count() == 2000
    assert {(r.doc_id, r.shard_) for r in back.collect()} == {(r.doc_id, r.shard) for r in got}
    assert sharding.assign_shards(df.limit(0), ["doc_id"]).collect() == []
