"""Scalar column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickweave.functions.ip import ipv4_to_long
from clickweave.functions.platform import classify_user_agent
from clickweave.functions.time import sunday_week_of_year, utc_day, utc_text_to_millis


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_ip_number(spark):
    assert one(spark, ipv4_to_long(F.col("a")), "192.168.233.201", "a string") == 3232295369
    assert one(spark, ipv4_to_long(F.col("a")), "10.0.0.256", "a string") is None


def test_sunday_weeks(spark):
    days = [dt.date(2018, 10, 18), dt.date(2018, 12, 30), dt.date(2019, 1, 6), dt.date(2022, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(sunday_week_of_year(F.col("d"))).collect()] == [42, 1, 2, 53]


def test_utc_day_and_task_time(spark):
    assert one(spark, utc_day(F.col("t")), 86_399_999, "t long") == dt.date(1970, 1, 1)
    assert one(spark, utc_day(F.col("t")), 86_400_000, "t long") == dt.date(1970, 1, 2)
    assert one(spark, utc_text_to_millis(F.col("s")), "2025-10-01 00:00:00", "s string") == 1759276800000
    assert one(spark, utc_text_to_millis(F.col("s")), "2025-10-01", "s string") is None
    assert one(spark, utc_text_to_millis(F.col("s")), "2025-02-30 00:00:00", "s string") is None


def test_platform_rule(spark):
    agents = {"shopapp/5.9 (iOS 16.0; scale/3.00)": "ios", "Mozilla (iPhone; CPU iPhone OS 17)": "other", "x (Linux; Android 8)": "android",
              "Windows NT": "pc", "X11; Linux x86_64": "pc", "Macintosh": "other", "iphone only": "other"}
    df = spark.createDataFrame([(a,) for a in agents], "a string")
    got = {r[0]: r[1] for r in df.select("a", classify_user_agent(F.col("a"))).collect()}
    assert got == agents
