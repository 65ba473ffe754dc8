"""Documents as tokens, packed into sequences of a fixed size.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most one bar per length.  Patterns of a few lengths that fill a sequence
are enumerated; non-negative least squares finds how often to repeat each so
that together they use up the histogram.  The counts are rounded, and what the
rounding leaves over is packed best fit.  Pieces then take the places of their
length in turn.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clickweave.llm.common import stored, text_of
from clickweave.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text that a task tokenizes at once, and words it remembers.
BLOCK_CHARS = 4_000_000
REMEMBERED_WORDS = 1_000_000
#: Pieces of equal length that are numbered in one run.
RUN_LENGTH = 2_000
#: Lengths that stand for the others as second and third piece of a pattern.
TYPICAL_LENGTHS = 7
LEAST_SQUARES_STEPS = 150


class WordEncoder:
    """Token ids word by word, for tokenizers that lower-case and split at
    white space and keep none of it.  A word is encoded once and remembered."""

    _shared: dict[str, WordEncoder] = {}
    _plain = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        #: How byte-level vocabularies write each byte.
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder per worker process, so that its memory serves all tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def word(self, word: str) -> bytes:
        """The ids of one word, 4 bytes each."""
        if (ids := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            plain = self._plain.fullmatch(word.lower())
            if plain and plain[2] and len(word) < 1000:
                ids = self.word(plain[1]) + self.full(plain[2])
            elif plain and not plain[2]:  # a single run of letters needs neither normalizing nor splitting
                written = plain[1].encode().decode("latin-1").translate(self.letters)
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()
            else:
                ids = self.full(word)
            if len(word) <= 100:
                self.known[word] = ids
        return ids

    def full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(split.flatten())
        ids = [self.word(w) for w in words.dictionary.to_pylist()]
        flat, size = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        of = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(size[of])))
        at = (np.cumsum(size) - size)[of] - ends[:-1]
        tokens = flat[np.repeat(at, size[of]) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for a, b in itertools.pairwise(bounds.tolist()):
            yield tokens[a:b]


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every row of ``docs``: ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, and ``ids`` if asked for.

    A document is its token ids and an end id; one that exceeds ``capacity``
    is cut.  A null or empty text is the end id alone.  Repeated rows each give
    their pieces; only the two named columns are read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            chars = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // BLOCK_CHARS
            for block in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(chars)) + 1):
                if len(block):
                    yield pieces_of(batch.slice(block[0], len(block)), encoder)

    def pieces_of(batch: pa.RecordBatch, encoder: WordEncoder) -> pa.RecordBatch:
        row, piece, start, length, crc, parts = [], [], [], [], [], []
        for i, ids in enumerate(encoder.texts(batch.column(1))):
            ids = np.append(ids, np.uint32(END_ID)).astype("<u4", copy=False)
            for n, at in enumerate(range(0, len(ids), capacity)):
                part = ids[at:at + capacity]
                for values, value in ((row, i), (piece, n), (start, at), (length, len(part)), (crc, zlib.crc32(part))):
                    values.append(value)
                if with_ids:
                    parts.append(part.view("<i4"))
        columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
        return pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.list_(pa.int32()))] * with_ids,
                                          names=[key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(key, text_of(text).alias("text")).mapInArrow(run, schema)


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of up to four lengths that fill a sequence, as rows padded with
    0.  ``counts[n]`` is the number of pieces of length n.

    The first length is any that occurs; the next up to two are typical ones;
    the last is the longest that still fits.
    """
    capacity, present = len(counts) - 1, np.flatnonzero(counts)
    share = np.cumsum(counts[present]) / counts.sum()
    typical = np.unique(present[np.searchsorted(share, (np.arange(TYPICAL_LENGTHS) + 0.5) / TYPICAL_LENGTHS)])
    found = []
    for middle in [(), *((a,) for a in typical), *itertools.combinations_with_replacement(typical, 2)]:
        left = capacity - present - sum(middle)
        first, left = present[left >= 0], left[left >= 0]
        last = np.searchsorted(present, left, side="right") - 1
        last = np.where(last >= 0, present[np.maximum(last, 0)], 0)
        rows = np.zeros((len(first), 4), np.int64)
        rows[:, 0], rows[:, 3] = first, last
        rows[:, 1:1 + len(middle)] = middle
        found.append(rows[left - last <= capacity // 512])
    return np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern, by non-negative least squares: the
    sum of squared differences between the pieces used and ``counts`` falls
    with every multiplicative step, and no repeat turns negative."""
    weights = (patterns > 0).astype(float)
    wanted = (counts[patterns] * weights).sum(axis=1)
    repeats = np.full(len(patterns), counts.sum() / max(1.0, weights.sum()))
    for _ in range(LEAST_SQUARES_STEPS):
        used = np.bincount(patterns.ravel(), (weights * repeats[:, None]).ravel(), len(counts))
        repeats *= wanted / np.maximum((used[patterns] * weights).sum(axis=1), 1e-12)
    return repeats


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and whole repeats that use every piece of the histogram once."""
    left, plan = counts.astype(np.int64).tolist(), []

    def take(pattern: tuple[int, ...], most: int) -> None:
        n = min([most, *(left[size] // pattern.count(size) for size in pattern)])
        if n > 0:
            plan.append((pattern, n))
            for size in pattern:
                left[size] -= n

    take((len(counts) - 1,), left[-1])
    rest = np.array(left)
    if rest.any() and len(patterns := full_patterns(rest)):
        # Rounding the running sum keeps the total number of sequences.
        whole = np.diff(np.floor(np.cumsum(fit_repeats(patterns, rest)) + 0.5), prepend=0).astype(int)
        for i in np.argsort(-whole, kind="stable")[:np.count_nonzero(whole)]:
            take(tuple(size for size in patterns[i].tolist() if size), int(whole[i]))
    sizes = [size for size, n in enumerate(left) if n]
    while sizes:  # best fit: the longest piece left, then always the longest that fits
        room, pattern = len(counts) - 1, []
        at = len(sizes) - 1
        while at >= 0:
            fits = min(room // sizes[at], left[sizes[at]])
            pattern += [sizes[at]] * fits
            room -= sizes[at] * fits
            at = min(at, bisect_right(sizes, room)) - 1
        take(tuple(pattern), left[pattern[0]])
        for size in {*pattern}:
            if not left[size]:
                sizes.remove(size)
    return plan


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Pieces of equal length are numbered in parts, so a length that many copies
    share does not end up in one task.  The plan has at most a few rows for
    each length, however many pieces there are.
    """
    number = Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")
    by_length = pieces.groupBy("length").count().collect()  # one row per length, at most capacity
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_length:
        counts[r["length"]] = r["count"]
    parts = F.element_at(F.lit((counts // RUN_LENGTH + 1).tolist()), (F.col("length") + 1).cast("int"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece"), parts).cast("int"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
             .select("length", "part", F.coalesce(before, F.lit(0)).alias("before")))
    numbered = (pieces.withColumn("turn", F.row_number().over(number) - 1).join(parts, ["length", "part"])
                .withColumn("turn", F.col("turn") + F.col("before")).select(*[c for c in pieces.columns if c != "part"], "turn"))

    # The places of each length in order: the first turn, its sequence and its offset there.
    places, taken, sequence = [], [0] * (capacity + 1), 0
    for pattern, n in packing_plan(counts) if by_length else []:
        at = 0
        for size in pattern:
            places.append((size << 40 | taken[size], sequence, at))
            taken[size], at = taken[size] + n, at + size
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn = batch.column("length").to_numpy() << 40 | batch.column("turn").to_numpy()
            place = table[np.searchsorted(table[:, 0], turn, side="right") - 1]
            kept = batch.drop_columns(["turn"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(place[:, 1] + turn - place[:, 0]), pa.array(place[:, 2])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "turn")
    return numbered.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` and their places in sequences.  ``tokenizer``
    defaults to the word vocabulary in the folder TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(stored(token_pieces(docs, tokenizer, key, text, capacity, with_ids), "pieces"), key, capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
