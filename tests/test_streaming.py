"""Streaming jobs: restarts, batch boundaries and agreement with batch results.

The tests copy the small tables into a scratch warehouse and deliver the
topic in several files, restarting each query from its checkpoint after
every delivery.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickweave.operators import parse, store
from clickweave.plans.ingest import accepted_events, range_index
from clickweave.streaming import carts as stream_carts
from clickweave.streaming import etl as stream_etl
from clickweave.streaming import flow as stream_flow
from clickweave.streaming import runner, sources, words
from clickweave.streaming import sessions as stream_sessions

PIECES = 3


def warehouse(small_root, scratch):
    """A copy of the small tables with the topic split into a folder whose
    files arrive one at a time; returns (root, deliver)."""
    root = os.path.join(scratch, "wh")
    os.makedirs(root)
    for name in os.listdir(small_root):
        if name != "beacon_topic.parquet":
            shutil.copy(os.path.join(small_root, name), os.path.join(root, name))
    topic = pq.read_table(os.path.join(small_root, "beacon_topic.parquet")).to_pandas()
    # Delivered out of order, so late records come after later ones.
    topic = topic.sample(frac=1.0, random_state=3).reset_index(drop=True)
    folder = os.path.join(root, "beacon_topic.parquet")
    os.makedirs(folder)
    chunks = [topic.iloc[i::PIECES] for i in range(PIECES)]

    def deliver(i):
        chunks[i].to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)

    return root, deliver, topic


def run_in_pieces(job, spark, root, deliver, base):
    out = None
    for i in range(PIECES):
        deliver(i)
        out = job(spark, root, base=base)
    return out


def batch_events(spark, topic):
    df = spark.createDataFrame(topic[["partition", "offset", "value"]])
    return parse.accepted(parse.classify_lines(df))


def test_log_lines_exactly_once_across_restarts(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    out = run_in_pieces(stream_etl.stream_log_lines, spark, root, deliver, f"{scratch}/lines")
    keys = out.groupBy("partition", "offset").count()
    assert keys.count() == len(topic) and keys.where("count > 1").count() == 0


def test_etl_outputs_partition_the_records(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    base = f"{scratch}/etl"
    for i in range(PIECES):
        deliver(i)
        paths = stream_etl.run_stream_etl(spark, root, with_store=True, base=base)
    events = spark.read.parquet(paths.events)
    rejects = spark.read.parquet(paths.quarantine)
    assert events.count() + rejects.count() == len(topic)
    expected = batch_events(spark, topic).count()
    assert events.count() == expected
    audit = spark.read.parquet(paths.audit).agg(F.sum("input_records"), F.sum("rejected")).first()
    assert audit[0] == len(topic) and audit[1] == rejects.count()
    stored = store.read_store(spark, paths.store)
    distinct = events.select("access_time", "uid", "en").distinct().count()
    assert stored.count() == distinct


def test_store_takes_in_several_batches_at_once(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    paths, index = stream_etl.etl_paths(f"{scratch}/etl", with_store=True), range_index(spark, root)
    held = []
    for i in range(PIECES):
        deliver(i)
        runner.drain(stream_etl.start_stream_etl(spark, sources.topic_stream(spark, root), index, paths, merge_every=2))
        held.append(store.event_table(spark, paths.store).current().marks.get("batch_id"))
    assert held == [None, 1, 1]
    stream_etl.merge_arrivals(spark, paths)
    stream_etl.merge_arrivals(spark, paths)  # nothing new
    assert store.event_table(spark, paths.store).current().number == 2
    store.load_events(spark, accepted_events(parse.classify_lines(spark.createDataFrame(topic[["value"]])), index), f"{scratch}/whole")
    stored, whole = (store.read_requests(spark, path).withColumn("params", F.to_json(F.array_sort(F.map_entries("params"))))
                     for path in (paths.store, f"{scratch}/whole"))
    assert stored.count() == whole.count() and stored.exceptAll(whole).isEmpty()


def test_stream_daily_counts(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    uv = run_in_pieces(stream_flow.stream_daily_uv, spark, root, deliver, f"{scratch}/uv")
    nu = stream_flow.stream_daily_new_users(spark, root)
    ev = batch_events(spark, topic).withColumn("day", F.to_date(F.timestamp_millis("access_time")))
    exp_uv = ev.groupBy("day").agg(F.count_distinct("uid").alias("uv"))
    exp_nu = ev.where("en = 'e_l'").groupBy("day").count()
    assert sorted(map(tuple, uv.collect())) == sorted(map(tuple, exp_uv.collect()))
    assert sorted(map(tuple, nu.collect())) == sorted(map(tuple, exp_nu.collect()))


def test_stream_sessions_equal_brute_force(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    got = run_in_pieces(stream_sessions.stream_sessionize, spark, root, deliver, f"{scratch}/sess")
    ev = batch_events(spark, topic)
    w = Window.partitionBy("uid").orderBy("access_time")
    prev = F.lag("access_time").over(w)
    x = ev.withColumn("_n", F.when(prev.isNull() | ((F.col("access_time") - prev) > 120000), 1).otherwise(0))
    x = x.withColumn("_g", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    exp = x.groupBy("uid", "_g").agg(
        F.min("access_time").alias("session_start"), F.max("access_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("en") == "e_pv").alias("page_views")).drop("_g")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_session_over_many_hours_stays_whole(spark, scratch):
    """A visitor active from 21:30 to 02:30, told in two interleaved batches."""
    write = stream_sessions.session_batch_writer(spark, f"{scratch}/sessions")
    times = [86_400 - 9_000 + 100 * i for i in range(181)]
    for batch_id in (0, 1):
        lines = [(f"1.2.3.4|{t}.0|s:80|/l?en=e_pv&uid=m",) for t in times[batch_id::2]]
        write(spark.createDataFrame(lines, "value string"), batch_id)
    assert len({r["session_start"] // 3_600_000 for r in spark.read.parquet(f"{scratch}/sessions").collect()}) == 6
    got = stream_sessions.read_sessions(spark, f"{scratch}/sessions").collect()
    assert [tuple(r) for r in got] == [("m", times[0] * 1000, times[-1] * 1000, 181, 181)]


def test_publish_stream_restarts_give_one_result(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    pieces = run_in_pieces(stream_flow.publish_flow_stream, spark, root, deliver, f"{scratch}/pub")
    whole = stream_flow.publish_flow_stream(spark, root, base=f"{scratch}/pub_once")
    once = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, pieces.collect())) == once
    # One more start with nothing new to read leaves everything as it was.
    assert sorted(map(tuple, stream_flow.publish_flow_stream(spark, root, base=f"{scratch}/pub").collect())) == once


def test_word_counts_add_up(spark, small_root, scratch):
    got = words.stream_word_count(spark, small_root, base=f"{scratch}/words")
    totals = {r["word"]: r["n"] for r in got.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    expected = Counter()
    for text in pq.read_table(os.path.join(small_root, "documents.parquet"))["text"].to_pylist():
        kept = (text or "").rstrip(" ")
        expected.update(kept.split(" ") if kept else [])
    assert totals == expected


def test_sessions_of_distant_days_stay_untouched(spark, scratch):
    # Made-up beacon lines of one visitor, around midnight and ten days later.
    midnight = 1_762_128_000_000

    def line(ms):
        return (f"10.0.0.1|{ms // 1000}.{ms % 1000:03d}|shop.test|/b.gif?en=e_pv&uid=u1&sid=s1",)

    path = f"{scratch}/sessions"
    write = stream_sessions.session_batch_writer(spark, path)

    def deliver(batch_id, *times):
        write(spark.createDataFrame([line(t) for t in times], "value string"), batch_id)
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}

    first = deliver(0, midnight - 60_000, midnight + 30_000)
    second = deliver(1, midnight + 10 * 86_400_000 + 5_000_000)
    assert first < second
    assert deliver(1, midnight + 10 * 86_400_000 + 5_000_000) == second  # a replay writes nothing
    got = sorted(map(tuple, stream_sessions.read_sessions(spark, path).collect()))
    late = midnight + 10 * 86_400_000 + 5_000_000
    assert got == [("u1", midnight - 60_000, midnight + 30_000, 2, 2), ("u1", late, late, 1, 1)]


def test_word_splitting(spark):
    # Made-up texts covering inner, leading and trailing spaces and tabs.
    df = spark.createDataFrame(pd.DataFrame({"text": ["a b a", "a", " x  y ", "t\tu", "   ", None, "p q \n"]}))
    got = {r["word"]: r["count"] for r in words.batch_word_counts(df).collect()}
    assert got == {"a": 3, "b": 1, "": 2, "x": 1, "y": 1, "t\tu": 1, "p": 1, "q": 1, "\n": 1}


def test_stream_geo_miss_equals_batch(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    got = run_in_pieces(stream_flow.stream_geo_miss_summary, spark, root, deliver, f"{scratch}/geo")
    ev = stream_etl.stream_events(spark, root)
    exp = ev.groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                F.count_if(F.col("country") == "unknown").alias("unmatched"))
    exp = exp.withColumn("unmatched_share", F.col("unmatched") / F.col("events"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_open_carts_across_restarts(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(stream_carts, "FOLD_EVERY", 2)
    root, deliver, topic = warehouse(small_root, scratch)
    base = f"{scratch}/carts"
    out = run_in_pieces(stream_carts.stream_open_carts, spark, root, deliver, base)
    assert stream_carts.last_fold(spark, base) == 1
    events = batch_events(spark, topic).select("uid", "en", "gid", "access_time").collect()
    last_order, added = {}, {}
    for e in events:
        if e["en"] == "e_ord":
            last_order[e["uid"]] = max(e["access_time"], last_order.get(e["uid"], 0))
    for e in events:
        if e["en"] == "e_ad" and (e["gid"] or "").strip() and e["access_time"] > last_order.get(e["uid"], -1):
            added.setdefault(e["uid"], []).append((e["access_time"], e["gid"]))
    want = {u: (sorted({g for _, g in a}), min(a)[0], max(a)[0]) for u, a in added.items()}
    assert want and {r["uid"]: tuple(r)[1:] for r in out.collect()} == want


def test_late_orders_and_additions(spark):
    # Made-up steps: folding between them must not change the carts.
    first = [("a", "9", 10), ("a", "10", 20), ("b", None, 50), ("c", "1", 5)]
    late = [("a", None, 10), ("b", "7", 50), ("b", "8", 51), ("c", None, 9)]
    df = [spark.createDataFrame(rows, stream_carts.carts.STEP_SCHEMA) for rows in (first, late)]
    whole = stream_carts.carts.open_carts(df[0].unionByName(df[1]))
    folded = stream_carts.carts.open_carts(stream_carts.carts.fold_steps(df[0]).unionByName(df[1]))
    assert sorted(map(tuple, whole.collect())) == [("a", ["10"], 20, 20), ("b", ["8"], 51, 51)]
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, whole.collect()))


def test_visitors_online_at_each_minute(spark, small_root, scratch):
    root, deliver, topic = warehouse(small_root, scratch)
    got = run_in_pieces(stream_flow.stream_visitors_online, spark, root, deliver, f"{scratch}/online")
    online = {}
    for r in batch_events(spark, topic).select("access_time", "uid").collect():
        for minute in range(-(-r["access_time"] // 60_000), (r["access_time"] + 120_000) // 60_000 + 1):
            online.setdefault(minute * 60, set()).add(r["uid"])
    rows = got.select(F.unix_seconds("minute"), "visitors").collect()
    assert {r[0]: r[1] for r in rows} == {minute: len(uids) for minute, uids in online.items()}


def test_one_file_leaves_the_work_before_it_spread(spark):
    rows = spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id())
    one = stream_flow.one_file(rows)
    assert one.rdd.getNumPartitions() == 1
    assert one.select("task").distinct().count() == 4
