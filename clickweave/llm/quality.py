"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit for each rule that failed.  A policy is a named, versioned
set of rules; applying one, or asking what each rule of it costs, reads the
ledger's bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import BLANKS, let, text_of, words_of
from clickweave.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that counts as repeated text when it occurs twice.
WINDOW = 3

#: Each rule says when a document fails, over the measurements.  A rule's bit
#: is its place here: add new rules at the end, and never reuse a place.
RULES = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 30 * m.n_words,
    "exclamations": lambda m: 100 * m.n_exclamations > 30 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "word_length": lambda m: (m.word_chars > 25 * m.n_words) | (m.word_chars < 2 * m.n_words),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations")


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules; a document that fails any of them is refused."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STRICT = Policy("strict", 1, tuple(RULES))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more, the
    first occurrence included.  Windows are compared by a 64-bit hash; the
    positions are sorted by it, so the cost stays n log n for any text."""
    def marked(at: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(at, i)["h"] == p["h"], F.lit(False))
        twice = F.filter(at, lambda p, i: same(p, i - 1) | same(p, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda p: F.array(*[p["i"] + k for k in range(WINDOW)])))))

    def over(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, marked))

    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    return let(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])), over)


def measured(text: Column) -> Column:
    """A struct of ``MEASURES`` for a text, in one pass over its words."""
    count = lambda pattern: F.size(F.split(text, pattern, -1)) - 1
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(BLANKS.replace("[", "[^")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return let(words_of(text), lambda w: let(of_lines, lambda of: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count(SYMBOLS).cast("long").alias("n_symbols"), of["dup"].cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"), of["n"].cast("long").alias("n_lines"),
        count("!").cast("long").alias("n_exclamations"))))


class _Fields:
    """Reads ``m.name`` as the field ``name`` of a struct column."""

    def __init__(self, column: Column):
        self._column = column

    def __getattr__(self, name: str) -> Column:
        return self._column[name]


def failed_bits(measures: Column) -> Column:
    """One bit per failed rule."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(rule(_Fields(measures)), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return bits


def passes(failed: Column, policy: Policy) -> Column:
    return failed.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the measurements and ``failed`` (the bits) of every row.

    A null text is an empty one: it has no words and fails ``few_words``.
    Repeated rows each get a row; only the two named columns are read.
    """
    of = docs.select(F.col(key), measured(text_of(text)).alias("m"))
    return of.select(key, *[F.col("m")[m].alias(m) for m in MEASURES], failed_bits(F.col("m")).alias("failed"))


def ablation(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """For each rule of each policy: documents that fail it, and documents that
    only it refuses, which dropping the rule would bring back.

    The ledger shrinks to one row per combination of bits before anything else
    happens, so the number of policies hardly matters.
    """
    asked = F.array(*[
        F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
                 F.lit(p.mask).cast("long").alias("mask"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for p in policies for rule in p.rules])
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n")).select("failed", "n", F.inline(asked))
    failing = F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)
    alone = F.when(F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit"), F.col("n")).otherwise(0)
    return counts.groupBy("policy", "version", "rule").agg(
        F.sum(failing).alias("failing"), F.sum(alone).alias("refused_by_it_alone"))


def keep_good(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the policy."""
    return docs.where(let(measured(text_of(text)), lambda m: passes(failed_bits(m), policy)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdicts of every document."""
    ledger = rule_ledger(read_table(spark, root, "documents"))
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes(F.col("failed"), BASE)).alias("base_failed"),
        passes(F.col("failed"), STRICT).alias("kept"), "failed")
