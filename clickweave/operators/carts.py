"""Open carts: what visitors carted and have not ordered.

Carts are kept as steps ``(uid, gid, access_time)``: cart additions, and orders,
whose ``gid`` is null.  An order takes the whole cart, so an addition is open
while its visitor has no order at or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickweave.functions.text import not_blank

STEP_SCHEMA = StructType([StructField("uid", StringType()), StructField("gid", StringType()),
                          StructField("access_time", LongType())])


def cart_steps(events: DataFrame) -> DataFrame:
    """The distinct steps among ``events``."""
    ordered = F.col("en") == "e_ord"
    carted = (F.col("en") == "e_ad") & not_blank(F.col("gid"))
    return events.where(ordered | carted).select(
        "uid", F.when(carted, F.col("gid")).alias("gid"), "access_time").distinct()


def fold_steps(steps: DataFrame) -> DataFrame:
    """The fewest steps that still tell all open carts, whatever steps arrive
    later: open additions, and each visitor's last order."""
    orders = steps.where(F.col("gid").isNull()).groupBy("uid").agg(F.max("access_time").alias("_ordered"))
    carted = steps.where(F.col("gid").isNotNull()).distinct().join(orders, "uid", "left")
    still_open = carted.where(F.col("_ordered").isNull() | (F.col("access_time") > F.col("_ordered")))
    last_orders = orders.select("uid", F.lit(None).cast("string").alias("gid"), F.col("_ordered").alias("access_time"))
    return still_open.select("uid", "gid", "access_time").unionByName(last_orders)


def open_carts(steps: DataFrame) -> DataFrame:
    """Per visitor with an open addition: its products as sent, and the times
    of the first and the last one."""
    at = F.col("access_time")
    return fold_steps(steps).where(F.col("gid").isNotNull()).groupBy("uid").agg(
        F.array_sort(F.collect_set("gid")).alias("goods_ids"),
        F.min(at).alias("first_added"), F.max(at).alias("last_added"))
