"""Visitor history: first appearances, the launches that should match them, and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import utc_day


def first_visits(history: DataFrame) -> DataFrame:
    """Each uid's smallest ``access_time`` and its UTC day (a partial
    aggregate, so a very active visitor costs one row per task)."""
    return history.groupBy("uid").agg(F.min("access_time").alias("first_access_time")).withColumn(
        "first_day", utc_day(F.col("first_access_time"))
    )


def launch_vs_first_visit(history: DataFrame) -> DataFrame:
    """Per day: launch events against visitors first seen that day.

    Rows equal in (access_time, uid, en) count once.  The history is read
    once: it shrinks to a row per visitor and day, of which the visitor's
    earliest is the first visit.  Days with neither are left out.
    """
    visits = history.groupBy("uid", utc_day(F.col("access_time")).alias("day")).agg(
        F.count_distinct(F.when(F.col("en") == "e_l", F.col("access_time"))).alias("launches"))
    first_day = F.min("day").over(Window.partitionBy("uid"))
    days = visits.withColumn("first", F.col("day") == first_day).groupBy("day").agg(
        F.sum("launches").cast("long").alias("launches"), F.count_if("first").alias("first_visits"))
    return days.where((F.col("launches") > 0) | (F.col("first_visits") > 0))


def visitor_retention(history: DataFrame) -> DataFrame:
    """How many visitors first seen in one week come back in later ones.

    Weeks start on Sunday and carry its date.  The history shrinks to a row per
    visitor and week before anything else.  Weeks without a visitor of the
    cohort have no row.
    """
    day = utc_day(F.col("access_time"))
    weeks = history.where(F.col("access_time").isNotNull()).select(
        "uid", F.date_sub(day, F.dayofweek(day) - 1).alias("week")).distinct()
    seen = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
    offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = seen.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "week_offset", "cohort_size", "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retained_share"))
