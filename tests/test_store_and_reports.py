"""Idempotent loads, the daily ETL, task result tables and the star schema."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from clickweave.operators import dimensions, store
from clickweave.plans import  reports
from clickweave.sinks import task_results

EV = "access_time long, uid string, en string, sid string, gid string, kw string, b_n string, os_n string, " \
     "ip string, country string, province string, city string"


def test_merge_keeps_greatest_row_and_is_idempotent(spark, scratch):
    rows = [
        (1000, "u", "e_pv", None, None, None, None, None, "1.1.1.1", "C", "P", "X"),
        (1000, "u", "e_pv", "s", None, None, None, None, "1.1.1.1", "C", "P", "X"),
        (1000, "u", "E_PV", "a", None, None, None, None, "1.1.1.1", "C", "P", "X"),
        (86_400_000, "u", "e_pv", "s", "g", None, None, None, "1.1.1.1", "C", "P", "X"),
    ]
    path = f"{scratch}/store"
    df = spark.createDataFrame(rows, EV)
    store.load_events(spark, df, path)
    first = sorted(tuple(r) for r in store.read_store(spark, path).collect())
    store.load_events(spark, df, path)
    again = sorted(tuple(r) for r in store.read_store(spark, path).collect())
    assert first == again and len(first) == 3
    kept = [r for r in first if r[0] == 1000 and r[2] == "e_pv"][0]
    assert kept[4] == "s"
    days = {r[3] for r in first}
    assert days == {dt.date(1970, 1, 1), dt.date(1970, 1, 2)}


def test_replace_task_result_keeps_other_tasks(spark, scratch):
    target = f"{scratch}/t"
    a = spark.createDataFrame([("p", 1)], "province string, n long")
    task_results.replace_task_result(a, target, 1)
    task_results.replace_task_result(a, target, 2)
    task_results.replace_task_result(spark.createDataFrame([], "province string, n long"), target, 1)
    schema = task_results.result_schema(a)
    got = task_results.read_task_results(spark, target, schema).collect()
    assert [tuple(r) for r in got] == [(2, "p", 1)]


def test_replace_task_result_job(spark, small_root):
    table = reports.replace_task_result(spark, small_root)
    windows = reports.task_windows(spark, small_root).where("valid").collect()
    expected = []
    for w in windows:
        expected += [tuple(r) for r in reports.area_top3_product(spark, small_root, w["task_id"]).collect()]
    assert sorted(map(tuple, table.collect())) == sorted(expected)


def test_run_task_reports_rejects_unusable_task(spark, small_root, scratch):
    bad = reports.task_windows(spark, small_root).where("NOT valid").first()["task_id"]
    with pytest.raises(ValueError):
        reports.run_task_reports(spark, small_root, bad, target=f"{scratch}/r")


def test_dimension_ids_survive_a_second_load(spark):
    dim = spark.createDataFrame([(7, "C", "P", "X")], "id long, country string, province string, city string")
    members = spark.createDataFrame([("C", "P", "X"), ("C", "P", "Y"), ("C", "all", "all")],
                                    "country string, province string, city string")
    once = dimensions.upsert_location_dimension(dim, members)
    rows = {(r["country"], r["province"], r["city"]): r["id"] for r in once.collect()}
    assert rows[("C", "P", "X")] == 7 and min(v for k, v in rows.items() if k != ("C", "P", "X")) > 7
    twice = dimensions.upsert_location_dimension(once, members)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_store_scan_prunes_days(spark, scratch):
    rows = [(86_400_000 * d + 5, "u", "e_pv", None, None, None, None, None, "1.1.1.1", "C", "P", "X") for d in range(5)]
    path = f"{scratch}/store"
    store.load_events(spark, spark.createDataFrame(rows, EV), path)
    got = store.scan_events(spark, path, 86_400_000, 3 * 86_400_000 + 5)
    assert sorted(r["access_time"] for r in got.collect()) == [86_400_005, 2 * 86_400_000 + 5]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_task_reports_replace_only_their_task(spark, small_root, scratch):
    target = f"{scratch}/results"
    listed = reports.run_all_task_reports(spark, small_root, target).collect()
    windows = reports.task_windows(spark, small_root).collect()
    usable = sorted(w["task_id"] for w in windows if w["valid"])
    assert sorted(r["task_id"] for r in listed if r["table_name"] == "invalid_task") == \
        sorted(w["task_id"] for w in windows if not w["valid"])

    def tables():
        return {name: sorted(map(tuple, spark.read.parquet(f"{target}/{name}").collect()), key=str)
                for name in reports.WRITTEN_TABLES}

    before = tables()
    rerun = reports.run_task_reports(spark, small_root, usable[0], target).collect()
    assert tables() == before
    assert sorted(map(tuple, rerun)) == sorted(tuple(r) for r in listed if r["task_id"] == usable[0])
    one = reports.area_top3_product(spark, small_root, usable[0]).count()
    assert {r["table_name"]: r["rows_written"] for r in rerun}["area_top3_product"] == one
