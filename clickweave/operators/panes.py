"""The reports of many tasks from one pass over the events.

Task windows overlap, so reporting them one by one reads the same events again
and again.  Here the timeline is cut at every task's bounds into panes.  Events are
summarised once per pane, by session, by product and by visitor, and each task's
reports merge the summaries of its panes.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import not_blank
from clickweave.functions.time import utc_day
from clickweave.operators import audience, products, sessions
from clickweave.operators.tasks import TaskRange

SESSION, PRODUCT, VISITOR = ["sid"], ["province", "city", "gid", "en"], ["day", "province", "b_n", "uid"]


@dataclass(frozen=True)
class Panes:
    """``bounds`` (pane, start_ms, end_ms) and ``members`` (pane, task_id)."""

    bounds: list[tuple[int, int, int]]
    members: list[tuple[int, int]]


def panes_of(tasks: list[TaskRange]) -> Panes:
    """The stretches between neighbouring task bounds that some task covers."""
    edges = sorted({edge for t in tasks if t.start_ms < t.end_ms for edge in (t.start_ms, t.end_ms)})
    members = [(pane, t.task_id) for t in tasks if t.start_ms < t.end_ms
               for pane in range(bisect_left(edges, t.start_ms), bisect_left(edges, t.end_ms))]
    return Panes([(pane, edges[pane], edges[pane + 1]) for pane in sorted({pane for pane, _ in members})], members)


def summarise(spark: SparkSession, events: DataFrame, panes: Panes) -> DataFrame:
    """Events per pane, grouped by session, by product and by visitor in one scan
    and one shuffle; ``of`` tells the three apart."""
    bounds = spark.createDataFrame(panes.bounds, "pane int, start_ms long, end_ms long")
    days = bounds.withColumn("day", F.explode(F.sequence(utc_day(F.col("start_ms")), utc_day(F.col("end_ms") - 1))))
    if panes.bounds:  # as literals, so that they prune a store's days
        first, last = panes.bounds[0][1], panes.bounds[-1][2]
        events = events.where(F.col("day").between(utc_day(F.lit(first)), utc_day(F.lit(last - 1))))
    at = F.col("access_time")
    inside = events.join(days, "day").where((at >= F.col("start_ms")) & (at < F.col("end_ms"))).select(
        "pane", at.alias("at"), F.col("en").alias("event"), *dict.fromkeys(SESSION + PRODUCT + VISITOR))
    sets = [["pane", *names] for names in (SESSION, PRODUCT, VISITOR)]
    of = F.when(F.grouping("sid") == 0, "session").when(F.grouping("gid") == 0, "product").otherwise("visitor")
    return inside.groupingSets(sets, *dict.fromkeys(sum(sets, []))).agg(
        of.alias("of"), F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "e_pv").alias("page_views"), F.count_if(F.col("event") == "e_l").alias("launches"))


def reports(spark: SparkSession, summaries: DataFrame, tasks: list[TaskRange], panes: Panes, goods: DataFrame) -> dict[str, DataFrame]:
    """Every report table of all ``tasks``, each with ``task_id``."""
    of_task = summaries.join(spark.createDataFrame(panes.members, "pane int, task_id long"), "pane")

    def part(name: str) -> DataFrame:
        return of_task.where(F.col("of") == name)

    lengths = part("session").where(F.col("sid").isNotNull()).groupBy("task_id", "sid").agg(
        sessions.seconds_between(F.min("first"), F.max("last")).alias("visit_length"), F.sum("page_views").alias("step_length"))

    # Many tasks share a product's summary, so the catalog is joined per task and product.
    gid = part("product").where(not_blank(F.col("gid"))).groupBy("task_id", *PRODUCT).agg(F.sum("events").alias("events"))
    ids = goods.select(F.col("goods_id").cast("string").alias("gid"), "cat_id")
    categories = gid.join(ids, "gid").groupBy("task_id", "cat_id").agg(*[
        F.sum(F.when(F.col("en") == en, F.col("events")).otherwise(0)).cast("long").alias(name)
        for name, en in (("click_count", "e_pv"), ("cart_count", "e_ad"), ("order_count", "e_ord"), ("pay_count", "e_pay"))])
    carts = gid.where(F.col("en") == "e_ad").withColumnRenamed("events", "cart_count")
    visitors = part("visitor")

    every = spark.createDataFrame([(t.task_id,) for t in tasks], "task_id long")

    def with_all(stats: DataFrame, count: str) -> DataFrame:
        """A row for tasks without a session too."""
        return every.join(stats, "task_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("long"))

    return {
        "session_aggr_stat": with_all(sessions.aggr_stat(lengths, "task_id"), "session_count"),
        "top5_category": products.top_categories(categories, "task_id"),
        "area_top3_product": products.area_top_products(products.province_cart_counts(carts, "task_id"), "task_id"),
        "session_averages": with_all(sessions.session_averages(lengths, "task_id"), "sessions"),
        "daily_new_users": visitors.where("launches > 0").groupBy("task_id", "day").agg(F.sum("launches").cast("long").alias("nu")),
        "province_uv": audience.distinct_visitors(visitors, "task_id", "province"),
        "daily_browser_uv": audience.distinct_visitors(visitors, "task_id", "day", "b_n"),
    }
