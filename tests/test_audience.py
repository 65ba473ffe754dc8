"""Sketched counts against exact ones, visitor history, platforms, the feed."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from clickweave.operators import parse
from clickweave.plans import audience as audience_plans
from clickweave.sources import tables
from clickweave.streaming import etl as stream_etl


def within(exact, approx, keys, pairs):
    joined = exact.join(approx, keys, "full")
    assert joined.count() == exact.count() == approx.count()
    for e, a in pairs:
        bad = joined.where(F.abs(F.col(a) - F.col(e)) > F.col(e) * 0.05)
        assert bad.count() == 0, bad.limit(3).collect()


def test_first_visits_and_launches(spark, small_root):
    fv = audience_plans.first_visits(spark, small_root)
    stored = tables.read_event_log(spark, small_root).select("uid", "access_time")
    logs = parse.accepted(parse.classify_lines(tables.read_access_log(spark, small_root))).select("uid", "access_time")
    topic = parse.accepted(parse.classify_lines(tables.read_table(spark, small_root, "beacon_topic")))
    allrows = stored.unionByName(logs).unionByName(topic.select("uid", "access_time"))
    exp = allrows.groupBy("uid").agg(F.min("access_time").alias("m"))
    got = fv.join(exp, "uid", "full")
    assert got.where(F.col("m").isNull() | (F.col("m") != F.col("first_access_time"))).count() == 0
    lv = audience_plans.launch_vs_first_visit(spark, small_root)
    assert lv.agg(F.sum("first_visits")).first()[0] == fv.count()
    assert lv.where("launches = 0 AND first_visits = 0").count() == 0


def test_daily_uv_feed_records(spark, small_root):
    for r in audience_plans.daily_uv_feed(spark, small_root).collect():
        rec = json.loads(r["record"])
        assert list(rec) == ["day", "uvCount"] and rec["day"] == r["day"] and rec["uvCount"].isdigit()
        assert " " not in r["record"]


def test_union_keeps_every_record(spark, small_root, scratch):
    out = stream_etl.union_streams(spark, small_root, base=f"{scratch}/u")
    n_logs = spark.read.parquet(f"{small_root}/access_log.parquet").count()
    n_topic = spark.read.parquet(f"{small_root}/beacon_topic.parquet").count()
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"access_log": n_logs, "beacon_topic": n_topic}
