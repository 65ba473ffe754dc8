"""Session summaries, histograms, shares and idle-gap sessionization."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickweave.operators import sessions

EV = "row_key string, access_time long, uid string, sid string, en string, kw string, gid string, " \
     "country string, province string, city string"


def test_summary_fields(spark):
    rows = [
        ("k2", 1000, "u", "s1", "e_s", "b", None, "C", "P2", "X2"),
        ("k1", 1000, "u", "s1", "e_pv", None, None, "C", "P1", "X1"),
        ("k3", 4999, "u", "s1", "e_s", "a", None, "C", "P3", "X3"),
        ("k4", 4999, "u", "s1", "e_s", " ", None, "C", "P3", "X3"),
        ("k5", 2000, "u", "s1", "e_ad", None, "9", "C", "P3", "X3"),
        ("k6", 3000, "u", "s1", "e_s", None, "shoes", "C", "P3", "X3"),
        ("k7", 10, "v", None, "e_pv", None, None, "C", "P", "X"),
    ]
    s = sessions.session_summary(spark.createDataFrame(rows, EV)).collect()
    assert len(s) == 1
    r = s[0]
    assert (r["province"], r["visit_length"], r["step_length"]) == ("P1", 3, 1)
    assert r["keywords"] == ["b", "a"] and r["goods_ids"] == ["9"]


def test_bucket_boundaries(spark):
    durations = [0, 3, 4, 30, 31, 60, 61, 1800, 1801]
    df = spark.createDataFrame([(d, 0) for d in durations], "visit_length long, step_length long")
    got = {r["bucket"]: r["sessions"] for r in sessions.duration_histogram(df).collect()}
    assert got == {"1s_3s": 2, "4s_6s": 1, "7s_9s": 0, "10s_30s": 1, "30s_60s": 2, "1m_3m": 1,
                   "3m_10m": 0, "10m_30m": 1, "30m": 1}
    steps = [0, 1, 30, 31, 60, 61]
    df = spark.createDataFrame([(0, s) for s in steps], "visit_length long, step_length long")
    got = {r["bucket"]: r["sessions"] for r in sessions.depth_histogram(df).collect()}
    assert got == {"1_3": 1, "4_6": 0, "7_9": 0, "10_30": 1, "30_60": 2, "60": 1}
    stat = sessions.aggr_stat(df).first()
    assert stat["session_count"] == 6 and stat["step_60"] == 0.17 and stat["time_1s_3s"] == 1.0


def test_no_sessions_gives_null_shares(spark):
    df = spark.createDataFrame([], "visit_length long, step_length long")
    stat = sessions.aggr_stat(df).first()
    assert stat["session_count"] == 0 and stat["time_30m"] is None
    avg = sessions.session_averages(df).first()
    assert avg["sessions"] == 0 and avg["avg_visit_length"] is None


def brute_force(df, gap):
    w = Window.partitionBy("uid").orderBy("access_time")
    prev = F.lag("access_time").over(w)
    new = F.when(prev.isNull() | ((F.col("access_time") - prev) > gap), 1).otherwise(0)
    grp = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))
    x = df.withColumn("_n", new).withColumn("_g", grp)
    start = F.min("access_time").over(Window.partitionBy("uid", "_g"))
    return x.withColumn("expected", F.concat(F.col("uid"), F.lit("_"), start.cast("string")))


def test_gap_rule(spark):
    df = spark.createDataFrame([("a", "u", 0), ("b", "u", 120000), ("c", "u", 240001), ("d", "u", 240001)],
                               "row_key string, uid string, access_time long")
    got = {r["row_key"]: r["session_id"] for r in sessions.sessionize(df).collect()}
    assert got == {"a": "u_0", "b": "u_0", "c": "u_240001", "d": "u_240001"}


def test_chunked_sessions_equal_single_window(spark):
    # Made-up visitors: one very active one whose sessions run over many
    # chunks, sparse ones, and repeated timestamps.
    rng = random.Random(7)
    rows, t = [], 0
    for i in range(3000):
        t += rng.choice([1000, 30000, 119999, 120000, 120001, 500000])
        rows.append((f"h{i}", "hot", t))
    for u in range(40):
        tt = rng.randrange(10 ** 8)
        for j in range(rng.randrange(1, 30)):
            tt += rng.choice([0, 5000, 120000, 130000, 4000000])
            rows.append((f"u{u}_{j}", f"u{u}", tt))
    df = spark.createDataFrame(rows, "row_key string, uid string, access_time long")
    got = sessions.sessionize(df, chunk_ms=600_000).select("row_key", "session_id")
    exp = brute_force(df, 120000).select("row_key", "expected")
    bad = got.join(exp, "row_key").where(F.col("session_id") != F.col("expected"))
    assert bad.count() == 0 and got.count() == len(rows)
