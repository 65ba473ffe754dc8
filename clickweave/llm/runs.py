"""Stretches of words that repeat periodically, such as looping output.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, that is at least two periods long and that no neighbouring word extends.
All runs of a text are found through a dictionary of basic factors: stretches
of 1, 2, 4, ... words get a name each, equal for equal stretches, from the two
names of their halves.  Where a stretch occurs again within twice its length,
its occurrences form arithmetic progressions, and the distances between
progressions are the only possible periods.  Each proposal is extended as far
as it goes by comparing names, and proposals that meet in one run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import text_of

#: Shorter runs are left alone: short repetitions are ordinary language.
LEAST_WORDS = 12
#: Characters of text that a task searches at once; a longer text is one block.
BLOCK_CHARS = 2_000_000


def named(keys: np.ndarray, at: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the stretches that begin at the positions ``at`` and have the
    given ``keys``: a number for each key that occurs repeatedly, and -1 - i at
    every other position i.  Also the repeated positions, by name and place,
    and their names."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
    alone = fresh & np.concatenate((fresh[1:], [True]))
    name = np.cumsum(fresh)[~alone].astype(np.int32)
    names = -1 - np.arange(total, dtype=np.int32)
    names[at[~alone]] = name
    return names, at[~alone], name


def proposed_periods(at: np.ndarray, name: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods from ``size`` to below twice that.

    ``at`` holds the occurrences of stretches of ``size`` words, by name and
    place.  Occurrences at most half a stretch apart follow each other in equal
    steps and form one progression; up to three further progressions begin
    within twice the length.  A run joins two of them, and either their last
    occurrences lie a period apart, or the second one's first occurrence lies a
    period behind some occurrence in the first.
    """
    breaks = np.flatnonzero((name[1:] != name[:-1]) | (2 * np.diff(at) > size)) + 1
    first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(at)])) - 1
    series = np.repeat(np.arange(len(first)), last - first + 1)
    for ahead in (1, 2, 3):
        for own, of, ends in ((np.arange(len(at)), series, first), (last, np.arange(len(first)), last)):
            reached = of + ahead < len(first)
            own, other = own[reached], ends[of[reached] + ahead]
            period = at[other] - at[own]
            good = (name[own] == name[other]) & (period >= size) & (period < 2 * size)
            yield at[own[good]], period[good]


def common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` (a < b) on are equal, to the right
    (``way`` 1), or before them to the left (``way`` -1)."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        i, j = (a + length, b + length) if way > 0 else (a - length - size, b - length - size)
        inside = np.flatnonzero((i >= 0) & (j + size <= len(names[0])))
        length[inside[names[level][i[inside]] == names[level][j[inside]]]] += size
    return length


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``symbols``, by start
    and then period."""
    total, names, found = len(symbols), [], []
    keys, at = symbols, np.arange(total)
    while len(at):
        size = 1 << len(names)
        level, at, name = named(keys, at, total)
        names.append(level)
        if not len(at):
            break
        found += proposed_periods(at, name, size)
        at = np.sort(at)
        at = at[at + size < total]
        at = at[level[at + size] >= 0]  # both halves of a repeated stretch are repeated
        keys = level[at].astype(np.int64) << 32 | level[at + size]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    at, period = (np.concatenate(c) for c in zip(*found, strict=True))
    both = np.unique(period * total + at)  # neighbours with one period lie in one run: the first is enough
    both = both[np.diff(both, prepend=-2) > 1]
    period, at = np.divmod(both, total)
    start = at - common(names, at, at + period, -1)
    end = at + period + common(names, at, at + period, 1)
    enough = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[enough], end[enough], period[enough]
    order = np.lexsort((period, end, start))  # multiples of a period span the same stretch
    start, end, period = start[order], end[order], period[order]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def runs_of_texts(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text with each run cut to one period."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "")
    words, of = words.filter(real), of[real.to_numpy(zero_copy_only=False)]
    code = words.dictionary_encode()
    # A word of one text never equals a word of another, so runs end with their text.
    start, length, period = find_runs(of * len(code.dictionary) + code.indices.to_numpy(), least)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    begins = np.searchsorted(of, np.arange(len(texts) + 1))
    row = np.searchsorted(begins, start, side="right") - 1
    fields = {"start": start - begins[row], "length": length, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in fields.values()], names=list(fields))
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    left = np.concatenate(([0], np.cumsum(kept)))[begins].astype(np.int32)
    collapsed = pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
    return pa.ListArray.from_arrays(pa.array(ends), runs), pc.binary_join(collapsed, " ")


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Each row's ``key``, ``runs`` (start, length and period in words, by start
    and then period) and ``collapsed``: the text without the words of any run
    after its first period, joined by single spaces.

    Words are what lies between ASCII blanks.  A null or blank text has no runs
    and collapses to the empty text.  Repeated rows each give a row; only the
    two named columns are read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // BLOCK_CHARS
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(block)) + 1):
                if len(rows):
                    some = batch.slice(rows[0], len(rows))
                    yield pa.RecordBatch.from_arrays([some.column(0), *runs_of_texts(some.column(1), least)],
                                                     names=[key, "runs", "collapsed"])

    return docs.select(key, text_of(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one (ties: the earliest,
    then the smallest period; nulls without a run) with its length in
    thousandths of its period, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, key, text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(F.lit(1000) * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
