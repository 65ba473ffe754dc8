"""Commits of versioned tables: whole or not at all, also for the jobs built on them."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from clickweave.operators import store
from clickweave.sinks.versioned import VersionedTable
from clickweave.streaming import flow as stream_flow
from clickweave.streaming import sessions as stream_sessions
from tests.test_streaming import warehouse

SCHEMA = "day int, n long"
HOUR = 3_600_000


def table(spark, scratch):
    return VersionedTable(spark, f"{scratch}/table", spark.createDataFrame([], SCHEMA).schema)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def killed(monkeypatch):
    """Break off the ``n``-th commit from now on, after its files are written."""
    def kill_at(n):
        left, publish = [n], VersionedTable._publish

        def fail(self, commit):
            left[0] -= 1
            if left[0] == 0:
                raise OSError("killed before the commit")
            publish(self, commit)

        monkeypatch.setattr(VersionedTable, "_publish", fail)

    yield kill_at
    monkeypatch.undo()


def test_replace_keeps_other_partitions(spark, scratch):
    t = table(spark, scratch)
    assert rows(t.read()) == []
    t.replace(spark.createDataFrame([(1, 10), (2, 20), (3, 30)], SCHEMA), None, {"a": 1})
    t.replace(spark.createDataFrame([(1, 11)], SCHEMA), [1, 2], {"b": 2})
    assert rows(t.read()) == [(1, 11), (3, 30)]
    assert rows(t.read([1, 2])) == [(1, 11)]
    assert t.current().marks == {"a": 1, "b": 2}
    t.replace(t.read([3]).selectExpr("day", "n + 1 AS n"), [3])  # from the partition that it replaces
    t.replace(t.read([3]).selectExpr("day", "n + 1 AS n"), [3])
    assert rows(table(spark, scratch).read()) == [(1, 11), (3, 32)]
    # Neither of the last two commits names the first version.
    assert len(glob.glob(f"{scratch}/table/version=*")) == 3


def test_two_writers_cannot_make_one_commit(spark, scratch, monkeypatch):
    t = table(spark, scratch)
    old = t.current()
    t.replace(spark.createDataFrame([(1, 10)], SCHEMA), None)
    monkeypatch.setattr(VersionedTable, "current", lambda self: old)
    with pytest.raises(RuntimeError):
        t.replace(spark.createDataFrame([(1, 11)], SCHEMA), None)


EVENTS = "access_time long, uid string, en string, sid string, gid string, kw string, b_n string, os_n string, " \
         "ip string, country string, province string, city string, url string, tt string"


def visits(spark, times):
    return spark.createDataFrame(
        [(t, f"u{t % 7}", "e_pv", "s", None, None, None, None, "1.1.1.1", "C", "P", "X", "http://a.test/", None if t % 2 else "title") for t in times], EVENTS)


def test_load_broken_off_leaves_the_store_as_it_was(spark, scratch, killed):
    path = f"{scratch}/store"
    store.load_events(spark, visits(spark, range(0, 100)), path)
    before = rows(store.read_store(spark, path))
    killed(1)
    with pytest.raises(OSError):
        store.load_events(spark, visits(spark, range(50, 150)), path)
    assert rows(store.read_store(spark, path)) == before
    store.load_events(spark, visits(spark, range(50, 150)), path)
    store.load_events(spark, visits(spark, range(0, 150)), f"{scratch}/whole")
    assert rows(store.read_store(spark, path)) == rows(store.read_store(spark, f"{scratch}/whole"))
    kept = {r["access_time"]: r for r in store.read_requests(spark, path).collect()}
    assert (kept[2]["url"], kept[2]["params"], kept[3]["params"]) == ("http://a.test/", {"tt": "title"}, {})


def test_one_hour_reads_few_row_groups(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a small day as if it were a large one
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        store.load_events(spark, visits(spark, range(0, 24 * HOUR, 20_000)), f"{scratch}/store")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    files = glob.glob(f"{scratch}/store/version=*/day=*/*.parquet")
    bounds = []
    for file in files:
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index("access_time")
        bounds += [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
    assert len(bounds) >= 20
    assert sum(b.min < 10 * HOUR and b.max >= 9 * HOUR for b in bounds) <= 4
    assert store.scan_events(spark, f"{scratch}/store", 9 * HOUR, 10 * HOUR).count() == 180


@pytest.mark.parametrize(("job", "commit"), [
    (stream_flow.stream_location_flow, 2), (stream_flow.publish_flow_stream, 4), (stream_flow.publish_flow_stream, 5),
    (stream_sessions.stream_sessionize, 2)])
def test_stream_killed_in_a_batch_goes_on_whole(spark, small_root, scratch, killed, monkeypatch, job, commit):
    root, deliver, _ = warehouse(small_root, scratch)
    killed(commit)
    deliver(0)
    job(spark, root, base=f"{scratch}/killed")
    deliver(1)
    deliver(2)
    with pytest.raises(Exception, match="killed before the commit"):
        job(spark, root, base=f"{scratch}/killed")
    monkeypatch.undo()
    assert rows(job(spark, root, base=f"{scratch}/killed")) == rows(job(spark, root, base=f"{scratch}/whole"))
    assert os.path.exists(f"{scratch}/killed/checkpoint")
