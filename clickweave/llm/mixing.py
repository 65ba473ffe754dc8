"""How often to repeat each document so that sources meet token targets.

Sources share the mix by weight, each up to a multiple of its own size.  Within
a source, documents get the rates closest in relative entropy to taking each
once, under the constraint that the expected words meet the target: rates of
the form ``min(limit, exp(tilt * size))``.  The tilts solve a convex dual, one
number per source, by Newton steps over the histogram of document sizes.  Rates
are then rounded to whole copies so that the words taken stay within about one
document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.common import free_name, stored, text_of, version_of, words_of
from clickweave.sources.tables import read_table

#: Source weights, repeated over the sources in code point order, null last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: The most often that a document, and so a source, is repeated.
LIMIT = 2
#: Relative distance from the target at which the Newton steps stop.
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Documents of equal size and source that are rounded in one run.
RUN_LENGTH = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """``source``, ``source_size`` and ``target``.

    Sources are taken in order of size per weight.  The first ones reach their
    limit; the rest share what is left by weight.  This is where repeated
    resharing of the excess ends.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * F.lit(float(share)) - limit * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    return (totals.withColumn("weight", weight).withColumn("level", level)
            .withColumn("full", limit * F.col("source_size") <= F.col("level") * F.col("weight"))
            # The level of the first source below its limit holds for all after it.
            .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(all_rows)["level"])
            .select("source", "source_size", F.when(F.col("full"), (limit * F.col("source_size")).cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def rate(tilt: Column, size: Column, limit: int = LIMIT) -> Column:
    # The exponent is bounded so that no intermediate value overflows.
    return F.least(F.lit(float(limit)), F.exp(F.least(tilt * size, F.lit(50.0))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``tilt``.

    Newton's method on the dual, whose slope in a source's tilt is the expected
    words less the target.  A step that leaves the interval known to hold the
    solution is replaced by halving it.  A step reads the size histogram, not
    the documents.
    """
    by_size = sizes.join(targets.select(F.col("source").alias("of"), "source_size"), F.col("source").eqNullSafe(F.col("of")))
    spread = by_size.groupBy("of").agg(F.max("size").alias("longest"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
    # At -40 / shortest no word is taken, at log(limit) / shortest every rate is at the limit.
    state = targets.join(spread, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", F.lit(0.0).alias("tilt"), (-40.0 / F.col("shortest")).alias("low"),
        (F.log(F.lit(float(limit))) / F.col("shortest")).alias("high"),
        ((F.col("source_size") == 0) | (F.col("target") >= limit * F.col("source_size"))).alias("done"))
    state = stored(state.withColumn("tilt", F.when(F.col("done"), F.coalesce("high", F.lit(1.0))).otherwise(F.col("tilt"))), "tilts")
    for _ in range(MAX_STEPS):
        if state.where(~F.col("done")).isEmpty():
            break
        r = rate(F.col("tilt"), F.col("size"), limit)
        words = F.col("n") * F.col("size") * r
        sums = (sizes.join(state.where(~F.col("done")).select(F.col("source").alias("of"), "tilt"), F.col("source").eqNullSafe(F.col("of")))
                .groupBy("of").agg(F.sum(words).alias("words"), F.sum(F.when(r < limit, words * F.col("size")).otherwise(0.0)).alias("slope")))
        over = F.col("words") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(over, F.col("slope"))
        near = F.abs(over) <= TOLERANCE * F.col("target")
        moved = F.when(F.col("done") | near, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", moved.alias("tilt"), F.coalesce(low, "low").alias("low"),
            F.coalesce(high, "high").alias("high"), (F.col("done") | near).alias("done")), "tilts")
    return state.select("source", "source_size", "target", "tilt")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[int] = WEIGHTS,
        share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """``key``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to ``limit``) of every row.

    A null text has no words; a null source is a source of its own.  Rounding
    walks a source's documents from the longest to the shortest and takes a copy whenever the sum of
    rates passes a whole number; runs of equal sizes are rounded in parts, so
    no group of copies has to fit in one task.  The result depends on the rows
    alone, so reruns agree.
    """
    docs = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                              F.size(words_of(text_of(text))).cast("long").alias("size")), "document_sizes")
    sizes = stored(docs.groupBy("source", "size").agg(F.count("*").alias("n")), "size_histogram")
    tilts = solve_tilts(sizes, stored(source_targets(sizes, weights, share, limit), "source_targets"), limit)
    by_size = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rates = (sizes.withColumnRenamed("source", "of").join(tilts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", rate(F.col("tilt"), F.col("size"), limit))
             .select(F.col("source").alias("s"), F.col("size").alias("z"), "source_size", "target", "rate",
                     F.coalesce(F.sum(F.col("n") * F.col("rate")).over(by_size), F.lit(0.0)).alias("before"),
                     F.ceil(F.col("n") / RUN_LENGTH).alias("parts")))
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    turn = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("key"))
    passed = lambda n: F.floor(F.col("start") + n * F.col("rate"))
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .withColumn("part", part).withColumn("start", F.col("before") % 1 + F.lit(0.5) + F.col("part") * 0.618034)
            .withColumn("turn", turn)
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    F.least(passed(F.col("turn")) - passed(F.col("turn") - 1), F.lit(limit)).alias("copies")))


def repeat_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it.
    Only rows that agree in key, text and source are taken alike."""
    own, times = free_name(docs, "version"), free_name(docs, "copies")
    marked = docs.withColumn(own, version_of(key, text, source))
    copies = mix(marked, own, text, source).groupBy(own).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    return (marked.join(copies, own)
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))).alias(times)).drop(times))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
