"""Purchase, basket and return reports on small made-up events, and against
plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickweave.operators import history, purchases

HOUR = 3_600_000


def test_latest_value_is_found_across_hours(spark):
    # Made-up events: one busy visitor, long pauses, ties in time and a null key.
    rng = random.Random(5)
    rows = [(rng.choice(["busy", "busy", "busy", "calm", None]), rng.randrange(60) * HOUR // 4, f"k{i:03d}",
             rng.choice([None, None, "x", "y", "z"])) for i in range(300)]
    df = spark.createDataFrame(rows, "uid string, access_time long, row_key string, mark string")
    got = {r["row_key"]: r["latest"] for r in purchases.with_latest(df, "uid", F.col("mark"), "latest").collect()}
    want = {}
    for uid, t, key, _ in rows:
        if uid is not None:
            before = [(u_t, k, m) for u, u_t, k, m in rows if u == uid and m is not None and u_t <= t]
            want[key] = max(before)[2] if before else None
    assert got == want


def test_funnel_counts_steps_in_order_only(spark):
    # Made-up visitors: a buys in order; b orders before carting; c carts before viewing.
    events = [("a", 1, "e_pv"), ("a", 1, "e_ad"), ("a", 2, "e_ord"), ("a", 2, "e_pay"), ("a", 2, "e_pay"),
              ("b", 1, "e_pv"), ("b", 2, "e_ord"), ("b", 3, "e_ad"), ("b", 4, "e_pay"),
              ("c", 1, "e_ad"), ("c", 2, "e_pv"), ("d", 1, "E_PV")]
    df = spark.createDataFrame(events, "uid string, access_time long, en string").withColumn(
        "day", F.lit("2025-01-01").cast("date"))
    assert [tuple(r) for r in purchases.purchase_funnel(df).collect()] == [(dt.date(2025, 1, 1), 3, 2, 1, 1)]
    assert purchases.purchase_funnel(df.limit(0)).count() == 0


def test_campaign_and_host(spark):
    urls = {
        "https://Shop.Example:8080/a?x=1&utm_source=News&utm_source=b#utm_source=c": ("shop.example", "news"),
        "http://a.b?utm_source=&utm_source=late": ("a.b", ""),
        "http://a.b/?my_utm_source=x&utm_sources=y": ("a.b", ""),
        "http://a.b/#top?utm_source=É%4A=1": ("a.b", "É%4a=1"),
        "no host": ("", ""),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in df.select("url", purchases.url_host(F.col("url")), purchases.campaign(F.col("url"))).collect():
        assert tuple(r)[1:] == urls[r[0]]


def test_retention_by_sunday_weeks(spark):
    def at(*day):
        return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    # Made-up visits: 2025-11-01 is a Saturday, the 2nd a Sunday.
    visits = [("a", at(2025, 11, 1)), ("a", at(2025, 11, 2)), ("a", at(2025, 11, 2)), ("a", at(2025, 11, 20)),
              ("b", at(2025, 10, 26)), ("c", at(2025, 11, 8))]
    df = spark.createDataFrame(visits, "uid string, access_time long")
    assert sorted(map(tuple, history.visitor_retention(df).collect())) == [
        (dt.date(2025, 10, 26), 0, 2, 2, 1.0), (dt.date(2025, 10, 26), 1, 2, 1, 0.5),
        (dt.date(2025, 10, 26), 3, 2, 1, 0.5), (dt.date(2025, 11, 2), 0, 1, 1, 1.0)]
