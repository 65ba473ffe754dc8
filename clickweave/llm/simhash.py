"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit i is set when more than half of the
hashes of its word shingles have it set.  Documents whose fingerprints differ
in at most three bits are linked, and linked documents form components.

Links are found by an equality join.  Cut into two halves, two such
fingerprints have one half that differs in at most one bit.  Each half is
therefore indexed once per bit with that bit left out: the halves then agree
in the entry for the bit in which they differ (in all entries if they are
equal).  Every fingerprint that shares an entry is verified bit by bit.  Equal
fingerprints are merged first, so copies cost nothing here, and fingerprints
that share an entry are searched outwards from one to the next instead of in
pairs.  Entries with very many fingerprints are split by digits of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.common import free_name, stored, text_of, version_of
from clickweave.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles hashed at once; longer texts are counted piece by piece.
BLOCK = 200_000
#: Fingerprints of one index entry that a task compares; larger entries are split.
CROWDED = 1 << 13


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK], strict=True)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (a long with the 64 bits) of every row."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    return docs.select(key, text_of(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def entries(prints: DataFrame) -> DataFrame:
    """The 64 index entries of each fingerprint: half, bit left out, the other
    31 bits.  ``entry`` packs the three into one long without loss."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit = np.uint64(1) << np.arange(32, dtype=np.uint64)
        slot = np.arange(64, dtype=np.uint64)[None, :] << np.uint64(32)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                own = batch.column(0)[at:at + 4096].to_numpy(zero_copy_only=False).view(np.uint64)
                halves = np.stack([own >> np.uint64(32), own & np.uint64(0xFFFFFFFF)], axis=1)
                keys = (halves[:, :, None] & ~bit).reshape(len(own), 64) | slot
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(own, 64).view(np.int64))],
                    names=["entry", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "entry long, fingerprint long")


def close(entry: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a and b, which share ``entry``, are linked and this is the first
    entry that they share, so that a link is reported by one entry only."""
    differ = a ^ b
    slot = (entry >> np.uint64(32) & np.uint64(63)).astype(np.int64)
    high, low = differ >> np.uint64(32), differ & np.uint64(0xFFFFFFFF)
    in_low = slot >= 32
    half = np.where(in_low, low, high)
    own_bit = np.uint64(1) << (slot % 32).astype(np.uint64)
    first = np.where(half == 0, slot % 32 == 0, half == own_bit) & ~(in_low & (np.bitwise_count(high) <= 1))
    return first & (np.bitwise_count(differ) <= MAX_BITS)


def links_within(entry: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked among rows sorted by entry.

    Entries with few fingerprints are compared at once; in larger ones each
    fingerprint is compared with those that no earlier one has reached.
    """
    left, right = [], []
    start = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
    size = np.diff(np.append(start, len(entry)))
    small = np.repeat(size <= 4, size)
    for step in (1, 2, 3):
        i = np.flatnonzero(small[:-step] & (entry[:-step] == entry[step:])) if len(entry) > step else np.zeros(0, int)
        i = i[close(entry[i], own[i], own[i + step])]
        left.append(own[i])
        right.append(own[i + step])
    for at, n in zip(start[size > 4], size[size > 4], strict=True):
        rest, key = own[at:at + n], entry[at:at + 1]
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = close(key, one, rest)
                if near.any():
                    hit = rest[near]
                    left.append(np.full(len(hit), one))
                    right.append(hit)
                    reached.extend(hit)
                    rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def narrower(crowded: DataFrame) -> DataFrame:
    """The 56 narrower entries of each fingerprint in a crowded one.

    Linked fingerprints differ in at most three of the eight hexadecimal digits
    of their other half, so five digits agree.  Each choice of five is added to
    the entry, without loss; a narrower entry has at most ``CROWDED`` fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices = np.array(list(combinations(range(8), 5)), np.uint64) * np.uint64(4)
        place = np.arange(5, dtype=np.uint64) * np.uint64(4)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                entry, own = (c[at:at + 4096].to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
                other = np.where(entry >> np.uint64(37) == 0, own & np.uint64(0xFFFFFFFF), own >> np.uint64(32))
                digits = ((other[:, None, None] >> choices) & np.uint64(15)) << place
                chosen = digits.sum(axis=2, dtype=np.uint64) | np.arange(len(choices), dtype=np.uint64) << np.uint64(20)
                keys = entry[:, None] | chosen << np.uint64(38)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(own, len(choices)).view(np.int64))],
                    names=["entry", "fingerprint"])

    return crowded.select("entry", "fingerprint").mapInArrow(run, "entry long, fingerprint long")


def compared(indexed: DataFrame, most: int) -> DataFrame:
    """Links ``a > b`` within each entry.  Entries with more than about ``most``
    fingerprints are not compared and never held whole: their rows are passed on
    as ``entry`` and ``a``, without ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64)
        held, crowded = (nothing, nothing), None
        for batch in batches:
            entry, own = (np.concatenate((h, c.to_numpy(zero_copy_only=False).view(np.uint64)))
                          for h, c in zip(held, batch.columns, strict=True))
            held = nothing, nothing
            if crowded is not None and (more := entry == crowded).any():
                yield passed_on(entry[more], own[more])
                entry, own = entry[~more], own[~more]
            if not len(entry):
                continue
            last = entry == entry[-1]  # this entry may go on
            if not last.all():
                yield found(entry[~last], own[~last])
            held = entry[last], own[last]
            if len(held[0]) > most:
                yield passed_on(*held)
                held, crowded = (nothing, nothing), entry[-1]
        if len(held[0]):
            yield found(*held)

    def found(entry: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        a, b = (x.view(np.int64) for x in links_within(entry, own))
        return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))],
                                          names=["entry", "a", "b"])

    def passed_on(entry: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(own.view(np.int64)), pa.nulls(len(own), pa.int64())],
                                          names=["entry", "a", "b"])

    return indexed.repartition("entry").sortWithinPartitions("entry").mapInArrow(run, "entry long, a long, b long")


def links(prints: DataFrame, most: int = CROWDED) -> DataFrame:
    """Pairs ``a > b`` of different fingerprints that connect every component.
    Entries with more than ``most`` fingerprints are split into narrower ones."""
    first = stored(compared(entries(prints), most), "links")
    pairs = first.where("b IS NOT NULL").select("a", "b")
    crowded = first.where("b IS NULL").select("entry", F.col("a").alias("fingerprint"))
    if crowded.isEmpty():
        return pairs
    return pairs.union(compared(narrower(crowded), CROWDED).select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of each node of
    ``edges`` (a, b).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on its smallest neighbour.  Each step is
    an aggregation and a join, so no neighbourhood has to fit in one task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of
    every row: the smallest key among the rows reachable over links.

    A null text is an empty one; all texts without words have fingerprint 0
    and are linked like others.  Null keys are never a component's id unless
    it has no other key.  Repeated rows are returned as often as they occur.
    Only the two named columns are read.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    own = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct_fingerprints")
    roots = connected(links(own))
    own = own.join(roots, own.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = own.groupBy("root").agg(F.min("least").alias("component_id"))
    of = own.join(least, "root").select("fingerprint", "component_id")
    return prints.join(of, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each component:
    the one with the smallest key.  Rows are told apart by key and text, so
    texts that share a key, or have none, are each judged by themselves."""
    own, turn = free_name(docs, "version"), free_name(docs, "turn")
    marked = docs.withColumn(own, version_of(key, text))
    copies = near_duplicates(marked, own, text).where(F.col(own) > F.col("component_id")).select(own).distinct()
    same = Window.partitionBy(own).orderBy(F.xxhash64(text))
    return (marked.join(copies, own, "left_anti").withColumn(turn, F.row_number().over(same)).where(F.col(turn) == 1)
            .select(docs.columns))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
