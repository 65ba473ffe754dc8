"""Documents packed into sequences on the fly, in one pass and little memory.

Every task keeps a fixed number of windows open.  A document goes into the
window that it fills best.  Where none has room enough, the fullest is filled to
the brim with the document's beginning and leaves.  What is still open when the
tasks end is joined into full sequences too, each task's rest behind those of
the tasks before it.  The very last tokens go into sequences whose lengths are
powers of two, which training takes without padding.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import stored, text_of
from clickweave.llm.packing import BLOCK_CHARS, CAPACITY, TOKENIZER_FILE, WordEncoder
from clickweave.sources.tables import read_table

END_ID = 2
#: Windows that a task keeps open.  More of them cut fewer documents.
OPEN_WINDOWS = 64
#: Rows that a task hands on at once.
ROWS = 20_000

FIELDS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class OpenWindows:
    """The windows of one task.  ``done`` collects the pieces of full ones as
    (key, start, ids, doc_tokens, window, offset)."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.done, self.count = capacity, most, [], 0
        self.open: list[tuple[int, int, list]] = []  # room left, number, pieces; least room first

    def place(self, key, ids: np.ndarray) -> None:
        """Deal out all of a document's tokens."""
        at, total = 0, len(ids)
        while at < total:
            left = total - at
            best = bisect_left(self.open, (left,)) if left < self.capacity else len(self.open)
            if best < len(self.open):
                room, number, pieces = self.open.pop(best)
            elif left >= self.capacity or len(self.open) < self.most:
                room, number, pieces = self.capacity, self.count, []
                self.count += 1
            else:
                room, number, pieces = self.open.pop(0)
            some = min(left, room)
            # A copy, so that an open window does not hold on to the whole block of tokens.
            pieces.append((key, at, ids[at:at + some].copy(), total, number, self.capacity - room))
            at += some
            if some == room:
                self.done += pieces
            else:
                insort(self.open, (room - some, number, pieces))


def first_pass(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str, capacity: int, most: int, with_ids: bool) -> DataFrame:
    """The pieces in full windows, and those left over with their ids, ``task``
    and ``place``: how many left-over tokens of the task come before."""
    kind = docs.schema[key].dataType.simpleString()

    def rows(key_type: pa.DataType, pieces: list, task: int, left: bool) -> pa.RecordBatch:
        keys, starts, ids, totals, windows, offsets = zip(*pieces, strict=True) if pieces else ([],) * 6
        sizes = [len(i) for i in ids]
        place = np.cumsum([0, *sizes])[:-1] if left else np.zeros(len(ids), np.int64)
        shown = [i.astype(np.int32) if left or with_ids else None for i in ids]
        columns = [pa.array(keys, key_type), *(pa.array(c, pa.int64()) for c in (
            starts, sizes, [checksum(i) for i in ids], totals, [task << 40 | w for w in windows], offsets))]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.full(len(ids), task), pa.int32()), pa.array(np.full(len(ids), left)), pa.array(place, pa.int64()),
             pa.array(shown, pa.list_(pa.int32()))], names=[key, *(f.split()[0] for f in FIELDS.split(", ")), "task", "is_left", "place", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, windows = WordEncoder.shared(tokenizer), TaskContext.get().partitionId(), OpenWindows(capacity, most)
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // BLOCK_CHARS
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(block)) + 1):
                if len(part):
                    some = batch.slice(part[0], len(part))
                    for name, ids in zip(some.column(0).to_pylist(), encoder.texts(some.column(1)), strict=True):
                        windows.place(name, np.append(ids, np.uint32(end_id)))
                        if len(windows.done) >= ROWS:
                            yield rows(some.schema.field(0).type, windows.done, task, False)
                            windows.done = []
        if windows.count:
            yield rows(batch.schema.field(0).type, windows.done, task, False)
            yield rows(batch.schema.field(0).type, [p for _, _, pieces in windows.open for p in pieces], task, True)

    return docs.select(key, text_of(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, {FIELDS}, task int, is_left boolean, place long, ids array<int>")


def last_sequences(total: int, capacity: int) -> np.ndarray:
    """Where the sequences of ``total`` left-over tokens begin behind the last
    full one, and the end: each length is a power of two."""
    ends = [total // capacity * capacity]
    for bit in reversed(range((total % capacity).bit_length())):
        if (total % capacity) >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    return np.array(ends, np.int64)


def pack_windows(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, open_windows: int = OPEN_WINDOWS, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents: ``key``, ``start`` in the document,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence and, if asked for, ``ids``.

    A document is its token ids and ``end_id``; a null or empty text is the end
    id alone.  Repeated rows each give their pieces; only the two named columns
    are read.  ``tokenizer`` defaults to the word vocabulary in the folder
    TOKENIZER_DIR names; others must lower-case and split at white space too.
    The first pass is stored, so every result comes from one and the same run.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(first_pass(docs, tokenizer, end_id, key, text, capacity, open_windows, with_ids), "windows")
    shown = [key, *(f.split()[0] for f in FIELDS.split(", ")), *["ids"] * with_ids]
    left = pieces.where("is_left")
    before, total = {}, 0
    for task, tokens in sorted(left.groupBy("task").agg(F.sum("length")).collect()):  # one number per task
        before[task] = total
        total += tokens
    last = last_sequences(total, capacity)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut left-over pieces where their sequences end."""
        for batch in batches:
            out = []
            columns = [batch.column(c).to_pylist() for c in (key, "start", "doc_tokens", "task", "place")]
            for name, start, tokens, task, place, ids in zip(*columns, batch.column("ids"), strict=True):
                ids, at = ids.values.to_numpy(), before[task] + place
                done = 0
                while done < len(ids):
                    n = int(np.searchsorted(last, at, side="right")) - 1
                    begin, end = (last[n], last[n + 1]) if n >= 0 else (at // capacity * capacity, (at // capacity + 1) * capacity)
                    some = ids[done:done + int(end) - at]
                    out.append((name, start + done, len(some), checksum(some), tokens, -1 - int(begin), at - int(begin), some))
                    done, at = done + len(some), at + len(some)
            *plain, ids = zip(*out, strict=True) if out else ([],) * 8
            types = [batch.schema.field(key).type, *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(plain, types, strict=True)]
                                             + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names=shown)

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {FIELDS}" + ", ids array<int>" * with_ids
    return pieces.where("not is_left").select(*shown).unionByName(left.mapInArrow(join, schema))


def window_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed on the fly into sequences of at most 4096 tokens."""
    return pack_windows(read_table(spark, root, "documents"))
