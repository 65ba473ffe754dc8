"""Multi-task result tables laid out as ``<target>/task_id=<id>/``.

Each run replaces exactly its own task's folder, also when its result is
empty, and leaves other tasks' rows alone, so reruns and any run order give
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.runtime import materialize
from clickweave.sinks.partitions import replace_partitions


def task_folder(target: str, task_id: int) -> str:
    return f"{target.rstrip('/')}/task_id={int(task_id)}"


def replace_task_result(df: DataFrame, target: str, task_id: int) -> str:
    """Overwrite the task's folder with ``df`` (its ``task_id`` column, if any,
    is carried by the folder name)."""
    path = task_folder(target, task_id)
    out = df.drop("task_id") if "task_id" in df.columns else df
    out.write.mode("overwrite").parquet(path)
    return path


def replace_task_results(df: DataFrame, target: str, task_ids: list[int]) -> dict[int, int]:
    """Replace the folders of several tasks with their rows of ``df``, also where
    there are none; returns the number of rows by task."""
    report = materialize(df)
    replace_partitions(report, target, "task_id", task_ids)
    return {int(task): rows for task, rows in report.groupBy("task_id").count().collect()}


def result_schema(df: DataFrame) -> StructType:
    fields = [f for f in df.schema.fields if f.name != "task_id"]
    return StructType([StructField("task_id", LongType(), False), *fields])


def read_task_results(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The whole table, ``task_id`` first; empty when no task has rows."""
    df = spark.read.schema(schema).option("basePath", target).parquet(target)
    return df.select(*schema.fieldNames())


def rows_of_task(spark: SparkSession, target: str, task_id: int) -> int:
    return spark.read.parquet(task_folder(target, task_id)).count()
