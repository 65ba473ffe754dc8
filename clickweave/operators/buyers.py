"""Which visitors are likely to order soon, learned from the week before."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.time import MS_PER_DAY
from clickweave.runtime import materialize

WEEK_MS = 7 * MS_PER_DAY
TRAITS = ["activity", "orders", "pause"]


def _until(time: int, name: str) -> list[Column]:
    """What each visitor's events before ``time`` amount to."""
    at, before = F.col("access_time"), F.col("access_time") < time
    return [F.count_if(before).alias(f"rows_{name}"), F.count_if(before & (F.col("en") == "e_ord")).alias(f"orders_{name}"),
            F.max(F.when(before, at)).alias(f"last_{name}")]


def _traits(visitors: DataFrame, name: str, start: int, time: int) -> DataFrame:
    """Events a day, orders a week and days since the last event, on rounded
    logarithmic scales, so that any number of visitors shares a few thousand
    combinations."""
    days = max(1.0, (time - start) / MS_PER_DAY)
    return visitors.where(F.col(f"rows_{name}") > 0).select(
        "*", (F.round(8 * F.log2(F.col(f"rows_{name}"))) / 8 - math.log2(days)).alias("activity"),
        (F.round(4 * F.log2(1 + F.col(f"orders_{name}") * (7 / days))) / 4).alias("orders"),
        (F.round(2 * F.log2(1 + (time - F.col(f"last_{name}")) / MS_PER_DAY)) / 2).alias("pause"))


def likely_buyers(events: DataFrame, cutoff: int) -> DataFrame:
    """``uid`` and ``probability`` of an order within a week from ``cutoff``
    (epoch ms), for every visitor with an event before it.

    A logistic regression learns from the last week before the cutoff: who
    ordered in it, given what was known when it began.  It is fitted to counts
    of visitors per combination of traits, in a fixed order, so reruns agree.
    Later events are never read.  A history of less than a week has nothing to
    learn from; every visitor then gets the share that has ordered so far.
    """
    known = events.where((F.col("access_time") < cutoff) & F.col("uid").isNotNull())
    learned = cutoff - WEEK_MS
    visitors = materialize(known.groupBy("uid").agg(
        F.min("access_time").alias("first"), *_until(learned, "then"), *_until(cutoff, "now")))
    start, share = visitors.agg(F.min("first"), F.avg((F.col("orders_now") > 0).cast("int"))).first()
    if start is None or start >= learned:
        return visitors.select("uid", F.lit(share or 0.0).alias("probability"))

    ordered = (F.col("orders_now") > F.col("orders_then")).cast("double")
    cells = _traits(visitors, "then", start, learned).groupBy(*TRAITS, ordered.alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    cells = materialize(cells.repartition(1).sortWithinPartitions(*TRAITS, "label"))
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        VectorAssembler(inputCols=TRAITS, outputCol="features").transform(cells))
    score = F.lit(float(model.intercept))
    for trait, factor in zip(TRAITS, model.coefficients.toArray().tolist(), strict=True):
        score = score + F.lit(factor) * F.col(trait)
    return _traits(visitors, "now", start, cutoff).select("uid", (1 / (1 + F.exp(-score))).alias("probability"))
