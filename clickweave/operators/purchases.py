"""What leads to a purchase: the day's funnel, searches and outside sources."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.text import not_blank, strip_control
from clickweave.operators.sessions import CHUNK_MS


def with_latest(events: DataFrame, key: str, value: Column, name: str, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add ``name``: of the same ``key``, the non-null ``value`` of the latest
    event at or before this one in ``access_time``, ties to the greatest
    ``row_key``; null without one.  Rows with a null key or time are left out.

    Each key's events are searched in chunks of ``chunk_ms``, and what earlier
    chunks end with is joined on, so a very active key spreads over many tasks.
    """
    at = F.col("access_time")
    rows = events.where(F.col(key).isNotNull() & at.isNotNull()).withColumn(
        "_chunk", F.floor(at / F.lit(chunk_ms)).cast("long")).withColumn(
        "_mark", F.when(value.isNotNull(), F.struct("access_time", "row_key", value.alias("value"))))
    chunks = rows.groupBy(key, "_chunk").agg(F.max("_mark").alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(key, "_chunk", F.max("_end").over(earlier).alias("_before"))
    inside = Window.partitionBy(key, "_chunk").orderBy("access_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_inside", F.max("_mark").over(inside)).join(chunks, [key, "_chunk"])
    return found.withColumn(name, F.coalesce("_inside", "_before")["value"]).drop(
        "_chunk", "_mark", "_inside", "_before")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day with page views, the visitors who viewed, then carted, then
    ordered, then paid, each step at or after the one before.

    Of a visitor's page views only the first matters and of the payments only
    the last, so those shrink to one row before the shuffle.
    """
    en, at = F.col("en"), F.col("access_time")
    steps = events.where(en.isin("e_pv", "e_ad", "e_ord", "e_pay")).groupBy(
        "day", "uid", "en", F.when(en.isin("e_ad", "e_ord"), at).alias("_point")
    ).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    visitor_day = Window.partitionBy("day", "uid")

    def first(step: str, since: str | None = None) -> Column:
        counted = en == step if since is None else (en == step) & (F.col("_first") >= F.col(since))
        return F.min(F.when(counted, F.col("_first"))).over(visitor_day)

    steps = (steps.withColumn("_viewed", first("e_pv")).withColumn("_carted", first("e_ad", "_viewed"))
             .withColumn("_ordered", first("e_ord", "_carted")))
    paid = F.coalesce((en == "e_pay") & (F.col("_last") >= F.col("_ordered")), F.lit(False))
    visitors = steps.groupBy("day", "uid").agg(
        F.max("_viewed").alias("_viewed"), F.max("_carted").alias("_carted"),
        F.max("_ordered").alias("_ordered"), F.max(paid).alias("_paid"))
    return visitors.groupBy("day").agg(
        F.count("_viewed").alias("viewed"), F.count("_carted").alias("carted"),
        F.count("_ordered").alias("ordered"), F.count_if("_paid").alias("paid"),
    ).where(F.col("viewed") > 0)


def search_outcomes(events: DataFrame) -> DataFrame:
    """Per searched keyword: searches, visitors, searches that led to a cart
    addition, and those additions.

    Keywords compare without case and outer blanks.  A cart addition belongs to
    the latest search of its session; additions without one are not counted.
    """
    en = F.col("en")
    keyword = F.when(en == "e_s", F.lower(strip_control(F.coalesce("kw", "gid"))))
    rows = events.withColumn("keyword", F.when(keyword != "", keyword))
    searches = rows.where(F.col("keyword").isNotNull())
    per_keyword = searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("uid").alias("visitors"))

    carts = (en == "e_ad") & not_blank(F.col("gid"))
    steps = rows.where(F.col("keyword").isNotNull() | carts).select("sid", "access_time", "row_key", "en", "keyword")
    search = F.when(F.col("keyword").isNotNull(), F.struct("keyword", "row_key"))
    credited = with_latest(steps, "sid", search, "search").where((en == "e_ad") & F.col("search").isNotNull())
    per_search = credited.groupBy("search").agg(F.count(F.lit(1)).alias("carts"))
    outcomes = per_search.groupBy(F.col("search.keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches_with_cart"), F.sum("carts").alias("carts"))
    return per_keyword.join(outcomes, "keyword", "left").select(
        "keyword", "searches", "visitors",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("searches_with_cart", "carts")])


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first '://', up to a '/', '?', '#' or ':'; else ''."""
    return lower_ascii(F.regexp_extract(url, r"://([^/?#:]*)", 1))


def campaign(url: Column) -> Column:
    """The value of the first ``utm_source`` parameter, undecoded; else ''."""
    query = F.regexp_extract(url, r"\A[^?]*\?([^#]*)", 1)
    return lower_ascii(F.regexp_extract(query, r"(?:\A|&)utm_source(?:=([^&]*))?(?:&|\z)", 1))


def channel_attribution(events: DataFrame, *by: str) -> DataFrame:
    """Per outside source: page views it brought, their visitors, and the
    orders and payments that followed it.

    A page view's source is its campaign, or else the host that referred to it,
    unless that is one of the shop's own.  Orders and payments go to the
    visitor's latest source, or to '' without one.  ``by`` names columns to
    report separately by, such as ``day``; a credit may come from another day.
    """
    en = F.col("en")
    views = events.where(en == "e_pv")
    own = views.select(url_host(F.col("url")).alias("_referrer")).distinct().withColumn("_own", F.lit(True))
    steps = events.where(en.isin("e_pv", "e_ord", "e_pay")).select(
        *by, "uid", "access_time", "row_key", "en",
        F.when(en == "e_pv", F.coalesce(campaign(F.col("url")), F.lit(""))).alias("_campaign"),
        F.when(en == "e_pv", url_host(F.col("ref"))).alias("_referrer"))
    outside = F.when(F.col("_own").isNull() & (F.col("_referrer") != ""), F.col("_referrer"))
    steps = steps.join(own, "_referrer", "left").select(
        *by, "uid", "access_time", "row_key", "en",
        F.when(F.col("_campaign") != "", F.col("_campaign")).otherwise(outside).alias("_visit"))
    steps = steps.where((en != "e_pv") | F.col("_visit").isNotNull())
    credited = with_latest(steps, "uid", F.col("_visit"), "_latest")
    return credited.groupBy(*by, F.coalesce("_visit", "_latest", F.lit("")).alias("source")).agg(
        F.count_if(en == "e_pv").alias("visits"), F.count_distinct(F.when(en == "e_pv", F.col("uid"))).alias("visitors"),
        F.count_if(en == "e_ord").alias("orders"), F.count_if(en == "e_pay").alias("payments"))
