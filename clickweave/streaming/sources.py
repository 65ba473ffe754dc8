"""Streaming sources: the beacon topic, stored tables and text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream: each new file is new input.

    ``<root>/<name>.parquet`` may be a folder of part files or a single file;
    a single file is picked out of its folder with a glob filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def topic_stream(spark: SparkSession, root: str, name: str = "beacon_topic",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Beacon topic records from a stored copy of the topic, earliest first.

    Columns ``topic, partition, offset, timestamp, key, value``.
    """
    return table_stream(spark, root, name, TOPIC_SCHEMA, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "beacon",
                       starting_offsets: str = "earliest") -> DataFrame:
    """The same records straight from Kafka (needs the Kafka connector).

    The query's checkpoint keeps the offsets, so a restart resumes after the
    last committed batch.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, one ``value`` per line."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files of a folder as a stream of lines."""
    return spark.readStream.text(path)
