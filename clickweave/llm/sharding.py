"""Placement of rows on shards through a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in an order of its own,
drawn from its name.  The shards take turns, and each claims the next free
slot of its order, until the table is full.  Shards then own equal numbers of
slots (within one), and adding or removing a shard leaves most slots with
their owner.  A row's key hashes to a slot; the slot names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import free_name
from clickweave.sources.tables import read_table

#: Slots of the lookup table: a prime well above 100 times the shard count.
TABLE_SIZE = 65_537
#: The largest table that is sent to every executor.
MAX_TABLE_SIZE = 2_000_000
#: The shards documents are dealt to.
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (an index into ``shards``) of each slot.  The result depends
    on the names, not on the order in which they are given."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if not len(shards) <= size <= MAX_TABLE_SIZE or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"size must be a prime from the shard count to {MAX_TABLE_SIZE}")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: xxhash.xxh64_intdigest(shards[i], seed=1) % size for i in turns}
    step = {i: xxhash.xxh64_intdigest(shards[i], seed=2) % (size - 1) + 1 if size > 2 else 1 for i in turns}
    owner, free = [-1] * size, size
    while free:
        for i in turns[:free]:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
    return owner


def slot_of(keys: Sequence[Column], size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS,
                  size: int = TABLE_SIZE) -> DataFrame:
    """``keys``, ``slot`` and ``shard`` of every row of ``df``.

    Rows with equal keys share a shard, nulls included; choose keys that tell
    rows apart, as one key's rows are never split.  No shuffle takes place:
    the table (its size is bounded) is broadcast.  Other columns are ignored,
    so their names cannot clash.  An empty table gives an empty result.
    """
    owners = df.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))], "slot int, shard string")
    placed = df.select(*[F.col(k) for k in keys], slot_of([F.col(k) for k in keys], size).alias("slot"))
    return placed.join(F.broadcast(owners), "slot").select(*keys, "slot", "shard")


def write_shards(df: DataFrame, path: str, keys: Sequence[str], shards: Sequence[str] = SHARDS,
                 size: int = TABLE_SIZE) -> None:
    """Write all columns of ``df`` under ``path``, one folder per shard."""
    slot, shard = free_name(df, "slot"), free_name(df, "shard")
    owners = df.sparkSession.createDataFrame(
        [(i, shards[owner]) for i, owner in enumerate(lookup_table(shards, size))], f"{slot} int, {shard} string")
    (df.withColumn(slot, slot_of([F.col(k) for k in keys], size)).join(F.broadcast(owners), slot).drop(slot)
       .write.partitionBy(shard).parquet(path))


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, by its id."""
    return assign_shards(read_table(spark, root, "documents"), ["doc_id"])
