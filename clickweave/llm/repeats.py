"""Removal of long passages that occur more than once.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in any document.  Repeated strings show as neighbours with a
long common prefix in a suffix array.  No task could hold the suffixes of a
whole corpus, so the strings are dealt out by content first:

1. Every string is assigned to its anchor, the ``GRAM`` bytes in it with the
   smallest hash.  Strings that are equal have equal anchors.  Neighbouring
   strings mostly share one, so a document becomes a short list of segments.
2. Anchors that occur once are done.  Of the others' segments, many are the same
   by their hash, as copies consist of them; two of each are read.
3. Each anchor's segments meet in one task, which builds their suffix array in
   two stages: only suffixes smaller than their successors are sorted, the
   others follow from them by a scan over the buckets of first bytes.  Common
   prefixes of neighbours then tell which strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import held, stored, text_of
from clickweave.sources.tables import read_table

LENGTH = 400
GRAM = 64
#: Bytes of text handled at once within a task.
BLOCK_BYTES = 1_500_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                              0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling."""
    hashes, reach, step = (data.astype(np.uint64) + np.uint64(1)) * _MIX[0], 1, 1
    while reach < GRAM:
        hashes = (hashes[:-reach] ^ (hashes[:-reach] >> np.uint64(29))) * _MIX[step] + hashes[reach:]
        reach, step = reach * 2, step + 1
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX[0]


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of the texts in ``data``, which ``bounds`` part: the text's
    number, the first string's start, the number of strings, and the anchor."""
    window = LENGTH - GRAM + 1
    starts = np.arange(len(data) - LENGTH + 1) if len(data) >= LENGTH else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(starts)]
    starts = starts[starts + LENGTH <= bounds[text + 1]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(data)
    # The smallest hash in each window, the first of equal ones: its place fills the low bits.
    place = np.uint64((1 << 28) - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    filled = np.concatenate((ranked, np.full(-len(ranked) % window, ~np.uint64(0)))).reshape(-1, window)
    ahead = np.minimum.accumulate(filled, axis=1).ravel()
    back = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[starts], ahead[starts + window - 1]) & place).astype(np.int64)
    text = text[starts]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    return text[first], starts[first], np.diff(np.append(first, len(starts))), hashes[anchor[first]]


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The bytes of some texts at a time: the first text's number, how much of it
    came before, the bytes, and where each text begins and ends in them.  A text
    longer than a block comes in parts that share no string and miss none."""
    width = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        start, stop = int(offsets[at]), int(offsets[to])
        if to > at + 1:
            yield at, 0, data[start:stop], offsets[at:to + 1] - start
        else:
            for cut in range(start, max(start, stop - LENGTH) + 1, BLOCK_BYTES):
                part = data[cut:min(stop, cut + BLOCK_BYTES + LENGTH - 1)]
                yield at, cut - start, part, np.array([0, len(part)])
        at = to


def two_stage_order(data: np.ndarray, wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions in the order of the suffixes that start there,
    as far as ``LENGTH`` bytes tell.

    ``room`` is the number of bytes from each position to the end of its text.
    A suffix smaller than its successor is sorted directly.  Every other one
    follows its successor: a scan over the buckets of first bytes, in order,
    finds the successors in order and appends what precedes them.
    """
    n = len(data)
    follows = np.append(data[1:], 0)
    last = room == 1
    # The next place where the byte changes or the text ends decides a run of equal bytes.
    decided = np.where((data != follows) | last, np.arange(n), n)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    small = (data[decided] < follows[decided]) & ~last[decided]
    needed = np.zeros(n, bool)
    needed[wanted] = True
    # Successors of needed positions are needed, up to the next small suffix.
    stop = np.minimum.accumulate(np.where(small | last, np.arange(n), n)[::-1])[::-1]
    reach = np.zeros(n + 1, np.int64)
    np.add.at(reach, wanted, 1)
    np.add.at(reach, stop[wanted] + 1, -1)
    needed |= np.cumsum(reach[:-1]) > 0

    text, seeds = data.tobytes(), np.flatnonzero(needed & (small | last))
    seeds = seeds[np.argsort(data[seeds], kind="stable")]
    cuts = np.searchsorted(data[seeds], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        own = seeds[cuts[byte]:cuts[byte + 1]]
        ends = own[last[own]]  # texts that end here come before all longer suffixes
        own = own[~last[own]]
        if not len(own) and not len(ends) and not induced[byte]:
            continue
        spans = room[own]
        own = np.array([i for _, i in sorted((text[i:i + min(LENGTH, r)], i) for i, r in zip(own.tolist(), spans.tolist(), strict=True))], np.int64)
        large, wave = [], np.concatenate([ends, *induced[byte]])
        while len(wave):  # equal bytes before a larger suffix stay in this bucket
            large.append(wave)
            before = wave[wave > 0] - 1
            wave = before[needed[before] & ~last[before] & (data[before] == byte)]
        here = np.concatenate([*large, own])
        order.append(here)
        before = here[here > 0] - 1
        before = before[needed[before] & ~last[before] & (data[before] > byte)]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            for part in np.split(before, np.flatnonzero(np.diff(data[before])) + 1):
                induced[data[part[0]]].append(part)
    order = np.concatenate(order)
    chosen = np.zeros(n, bool)
    chosen[wanted] = True
    return order[chosen[order]]


def repeated_starts(data: np.ndarray, wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Which positions have a neighbour in suffix order with ``LENGTH`` bytes in
    common.  Each of ``wanted`` has that much room."""
    order = two_stage_order(data, wanted, room)
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    pair = np.arange(len(order) - 1)
    for at in range(0, LENGTH, 8):
        pair = pair[words[order[pair] + at] == words[order[pair + 1] + at]]
    found = np.zeros(len(data), bool)
    found[order[pair]] = found[order[pair + 1]] = True
    return found


def text_anchors(docs: DataFrame) -> DataFrame:
    """The segments of all texts in ``docs`` (key, blob, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, before, data, bounds in blocks(batch.column(2)):
                text, start, strings, anchor = segments(data, bounds)
                view = memoryview(data)
                whole = np.fromiter((xxhash.xxh3_64_intdigest(view[a:a + n + LENGTH - 1]) for a, n in zip(start.tolist(), strings.tolist(), strict=True)),
                                    np.uint64, len(start))
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start - bounds[text] + before), pa.array(strings),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["key", "blob", "start", "strings", "anchor", "segment"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, blob binary, start long, strings long, anchor long, segment long")


def segment_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` segments, each read where its row says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, some in zip(batch.column(0), batch.column(1), strict=True):
                data, some = text.as_buffer().to_pybytes(), some.as_py()
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([s[name] for s in some], pa.int64()) for name in ("anchor", "segment", "copy")),
                     pa.array([data[s["start"]:s["start"] + s["strings"] + LENGTH - 1] for s in some], pa.binary())],
                    names=["anchor", "segment", "copy", "bytes"])

    by_text = wanted.groupBy(F.col("key").alias("k"), F.col("blob").alias("b")).agg(
        F.collect_list(F.struct("anchor", "segment", "copy", "start", "strings")).alias("some"))
    return (docs.join(by_text, docs.key.eqNullSafe(by_text.k) & (docs.blob == by_text.b)).select("text", "some")
            .mapInArrow(run, "anchor long, segment long, copy long, bytes binary"))


def compared(texts: DataFrame) -> DataFrame:
    """Runs of repeated strings (from, to) within segments, found among the
    segments of each anchor.  Second copies only serve to be found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for batch in batches:
            for anchor, segment, copy, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK_BYTES // 2 and anchor != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                if (anchor, segment, copy) != before:  # documents without a key may deliver a segment again
                    held.append((anchor, segment, copy, data))
                    size, before = size + len(data), (anchor, segment, copy)
        if held:
            yield found(held)

    def found(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        size = np.array([len(data) for *_, data in held])
        data, ends = np.frombuffer(b"".join(data for *_, data in held), np.uint8), np.cumsum(size)
        room = np.repeat(ends, size) - np.arange(len(data))
        repeated = repeated_starts(data, np.flatnonzero(room >= LENGTH), room)
        # A segment's last bytes start no string, so runs never cross segments.
        edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        of = np.searchsorted(ends, start, side="right")
        ids = np.array([ids for *ids, _ in held], np.int64)
        once = ids[of, 2] == 0
        start, stop, of = start[once], stop[once], of[once]
        first = ends[of] - size[of]
        return pa.RecordBatch.from_arrays([pa.array(ids[of, 0]), pa.array(ids[of, 1]), pa.array(start - first), pa.array(stop - first)],
                                          names=["anchor", "segment", "from", "to"])

    return (texts.repartition("anchor").sortWithinPartitions("anchor", "segment", "copy")
            .mapInArrow(run, "anchor long, segment long, from long, to long"))


def counted(texts: DataFrame) -> DataFrame:
    """The same runs string by string, for anchors with too many different
    segments for one task: equal strings are counted by a hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, copy, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                view, n = memoryview(data), len(data) - LENGTH + 1
                strings = np.fromiter((xxhash.xxh3_64_intdigest(view[i:i + LENGTH]) for i in range(n)), np.uint64, n)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(n, value)) for value in (anchor, segment, copy)), pa.array(np.arange(n)), pa.array(strings.view(np.int64))],
                    names=["anchor", "segment", "copy", "from", "string"])

    strings = texts.dropDuplicates(["anchor", "segment", "copy"]).mapInArrow(
        run, "anchor long, segment long, copy long, from long, string long")
    often = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.where("copy = 0").join(often, ["anchor", "string"]).select("anchor", "segment", "from", (F.col("from") + 1).alias("to"))


#: Anchors with more different segments than this are handled string by string.
MOST_SEGMENTS = 20_000


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``blob`` and ``ranges`` (from, to): the bytes of each text in ``docs``
    (key, blob, text) that lie in repeated strings.  Ranges may overlap."""
    anchors = stored(text_anchors(docs), "anchors")
    place = F.struct("blob", "key", "start", "strings")
    kinds = anchors.groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.when(F.count("*") > 1, F.max(place)).alias("other"))
    with held(kinds, "segments") as kinds:
        often = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1").drop("n")
        many = often.where(F.col("kinds") > MOST_SEGMENTS)
        copies = F.when(F.col("n") > 1, F.array("one", "other")).otherwise(F.array("one"))
        wanted = kinds.join(often, "anchor").select("anchor", "segment", F.posexplode(copies).alias("copy", "at"))
        with held(segment_texts(docs, wanted.select("anchor", "segment", "copy", "at.*")), "segment_texts") as texts:
            few, rest = texts.join(many, "anchor", "left_anti"), texts.join(many, "anchor", "left_semi")
            repeated = stored(compared(few).unionByName(counted(rest)), "repeated")
    ranges = anchors.join(repeated, ["anchor", "segment"]).select(
        "blob", F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + LENGTH - 1).alias("to")).alias("range"))
    return ranges.groupBy("blob").agg(F.collect_set("range").alias("ranges"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` of every row, and what is left as ``text`` if asked for.

    A null text is an empty one.  Strings are compared as UTF-8 bytes and never
    reach over two documents; a character cut in two is left out of ``text``.
    Repeated rows are copies of each other.  Only the two named columns are
    read.
    """
    value = text_of(text)
    docs = docs.select(F.col(key).alias("key"), F.substring(F.unhex(F.sha2(value, 256)), 1, 16).alias("blob"), value.cast("binary").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, at, removed, spans = memoryview(data.as_buffer()), [], 0, 0, 0
                for start, stop in sorted((r["from"], r["to"]) for r in ranges.as_py() or ()):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans, at = spans + 1, start
                    removed, at = removed + max(0, stop - at), max(at, stop)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if with_text else None))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()][:4 + with_text]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                                             names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"][:5 + with_text])

    return (docs.join(repeated_ranges(docs), "blob", "left").select("key", "text", "ranges")
            .mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    return remove_repeats(read_table(spark, root, "documents"))
