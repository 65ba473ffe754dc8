"""Batch readers for the warehouse tables.

A warehouse root holds one Parquet table per name (``<root>/<name>.parquet``).
Readers return typed DataFrames and never collect; filters and projections
applied by callers are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import utc_day


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing raw lines is the per-row heavy step; a table stored as one large
    file would otherwise be parsed by a single task.  Large inputs already
    have more splits than cores and are left alone, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_access_log(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Raw beacon lines ``(log_day, value)``; ``day`` keeps one log folder.

    A folder's lines usually lie together in a few files, so they are dealt out
    to all tasks; otherwise those few would parse the whole day.
    """
    df = read_table(spark, root, "access_log")
    if day is None:
        return spread(df)
    tasks = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return df.where(F.col("log_day") == F.lit(day).cast("date")).repartition(tasks)


def read_topic_table(spark: SparkSession, root: str, name: str = "beacon_topic") -> DataFrame:
    """Stored topic records, spread for parsing."""
    return spread(read_table(spark, root, name))


def read_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Stored events with ``access_time`` as a number and the UTC ``day``."""
    df = read_table(spark, root, "event_log")
    at = F.col("access_time").try_cast("long")
    return df.withColumn("access_time", at).withColumn("day", utc_day(at))


def read_ip_rule_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_rules")


def read_goods_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "goods")


def read_tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spark_task")


def read_goods_jdbc(spark: SparkSession, url: str, table: str = "ecs_goods", properties: dict | None = None,
                    num_partitions: int = 8, upper_bound: int = 2_147_483_647) -> DataFrame:
    """The goods lookup from a relational catalog over JDBC.

    Reads ``goods_id, cat_id`` in ``num_partitions`` parallel id ranges; the
    id-range filter of ``operators.products.read_goods`` is pushed down.
    """
    return spark.read.jdbc(
        url, f"(SELECT goods_id, cat_id FROM {table}) goods", column="goods_id",
        lowerBound=1, upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {},
    )
