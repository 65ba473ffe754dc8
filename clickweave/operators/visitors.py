"""A register of all visitors, and sets of visitors that can be merged.

Counts of distinct visitors of single days cannot be added up.  Sets can be
merged: the register gives each visitor a number once and for all, and a day's
visitors are bits at these numbers, stored in pieces of 32,768.  The visitors of
any range of days then come from a few bytes for each visitor and day, exactly.
The register also keeps each visitor's first appearance, so that a new day is
compared with the visitors known so far and not with all earlier events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType

from clickweave.functions.time import utc_day
from clickweave.runtime import materialize
from clickweave.sinks.versioned import VersionedTable

VISITOR_SCHEMA = StructType([StructField("uid", StringType()), StructField("number", LongType()),
                             StructField("first_access_time", LongType()), StructField("part", IntegerType())])
SET_SCHEMA = StructType([StructField("piece", LongType()), StructField("visitors", BinaryType()), StructField("day", DateType())])
#: Parts of the register whose visitors are numbered on their own.
PARTS = 32
PART_BITS = 40


def registered(known: DataFrame, seen: DataFrame, parts: int = PARTS) -> DataFrame:
    """The register after ``seen`` (uid, first_access_time): known visitors keep
    their numbers, new ones follow in their part."""
    new = seen.select("uid", F.lit(None).cast("long").alias("number"), "first_access_time", F.pmod(F.hash("uid"), F.lit(parts)).alias("part"))
    every = known.unionByName(new).groupBy("part", "uid").agg(F.max("number").alias("number"), F.min("first_access_time").alias("first_access_time"))
    last = F.coalesce(F.max("number").over(Window.partitionBy("part")), F.shiftleft(F.col("part").cast("long"), PART_BITS))
    turn = F.row_number().over(Window.partitionBy("part").orderBy(F.col("number").isNotNull(), "uid"))  # new ones first
    return every.withColumn("number", F.coalesce("number", last + turn)).select(*VISITOR_SCHEMA.fieldNames())


def visitor_sets(visits: DataFrame, register: DataFrame) -> DataFrame:
    """The visitors of each day of ``visits`` (uid, day) as bits."""
    numbered = visits.join(register.select("uid", "number"), "uid")
    return numbered.groupBy("day", F.bitmap_bucket_number("number").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))


def active_visitors(sets: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with visitors, ``visitors_<n>d``: the distinct visitors of the
    ``n`` calendar days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reach = sets.withColumn("ahead", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    reach = reach.join(sets.select("day").distinct(), "day", "left_semi")
    pieces = reach.groupBy("day", "piece").agg(*[
        F.bitmap_count(F.bitmap_or_agg(F.when(F.col("ahead") < n, F.col("visitors")))).alias(f"visitors_{n}d") for n in spans])
    return pieces.groupBy("day").agg(*[F.sum(f"visitors_{n}d").alias(f"visitors_{n}d") for n in spans])


class VisitorLog:
    """The register and the daily sets under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.register = VersionedTable(spark, f"{path}/visitors", VISITOR_SCHEMA, "part")
        self.days = VersionedTable(spark, f"{path}/days", SET_SCHEMA, "day")

    def record(self, events: DataFrame) -> list:
        """Take in the visitors of ``events`` (access_time, uid); returns the
        days that they touch.  Recording events again changes nothing."""
        visits = materialize(events.groupBy("uid", utc_day(F.col("access_time")).alias("day")).agg(F.min("access_time").alias("at")))
        days = sorted(r[0] for r in visits.select("day").distinct().collect())
        if days:
            seen = visits.groupBy("uid").agg(F.min("at").alias("first_access_time"))
            self.register.replace(registered(self.register.read(), seen), None)
            both = self.days.read(days).unionByName(visitor_sets(visits, self.register.read()))
            self.days.replace(both.groupBy("day", "piece").agg(F.bitmap_or_agg("visitors").alias("visitors")), days)
        return days

    def first_visits(self) -> DataFrame:
        first = F.col("first_access_time")
        return self.register.read().select("uid", first, utc_day(first).alias("first_day"))

    def active_visitors(self) -> DataFrame:
        return active_visitors(self.days.read())
