"""Day log folders as a source."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickweave.sources import tables


def test_a_folder_that_lies_in_one_file_is_dealt_to_all_tasks(spark, scratch):
    days = [dt.date(2025, 1, d) for d in range(1, 9)]
    for day in days:
        spark.range(400).select(F.lit(day).alias("log_day"), F.col("id").cast("string").alias("value")).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/access_log.parquet")
    lines = tables.read_access_log(spark, scratch, days[2])
    per_task = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and max(per_task) <= 2 * 400 / spark.sparkContext.defaultParallelism
