"""Idle-gap sessions maintained from the beacon stream.

Spark's streaming session windows need a watermark, which drops late events,
so sessions are merged in ``foreachBatch`` instead.  They are stored in pieces
that end at each full hour, partitioned by day, so that the day of a very active
visitor is shared by many tasks.  A batch's accepted events become points
(visitor, time, events, page views) and are merged, as intervals, with the pieces
of their own hours: ordered by start, an item opens a new piece when it starts
more than the gap after every earlier item ended.  Other days stay untouched.
Readers join the pieces that meet at a full hour.  A batch's days change in one
commit that names the batch, so a batch replayed after a failure is not merged
twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clickweave.functions.time import utc_day
from clickweave.operators import parse
from clickweave.operators.sessions import CHUNK_MS, IDLE_GAP_MS
from clickweave.runtime import configure, work_dir
from clickweave.sinks.versioned import VersionedTable
from clickweave.streaming import runner, sources

PIECE_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("session_start", LongType()),
    StructField("session_end", LongType()),
    StructField("events", LongType()),
    StructField("page_views", LongType()),
    StructField("day", DateType()),
])
SESSION_COLUMNS = ("uid", "session_start", "session_end", "events", "page_views")


def merge_intervals(items: DataFrame, gap_ms: int = IDLE_GAP_MS, key: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Merge (session_start, session_end, events, page_views) items of one
    ``key`` whose gap is at most ``gap_ms`` into sessions, summing the counts."""
    w = Window.partitionBy(*key).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = prev_end.isNull() | ((F.col("session_start") - prev_end) > gap_ms)
    grouped = items.withColumn("_new", new.cast("int")).withColumn(
        "_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*key, "_g").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("page_views").cast("long").alias("page_views"),
    ).drop("_g")


def session_batch_writer(spark: SparkSession, path: str, gap_ms: int = IDLE_GAP_MS):
    table = VersionedTable(spark, path, PIECE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = parse.accepted(parse.classify_lines(batch))
        points = ok.groupBy("uid", "access_time").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("en") == "e_pv").alias("page_views"),
        ).select(
            "uid", F.col("access_time").alias("session_start"), F.col("access_time").alias("session_end"),
            "events", "page_views", utc_day(F.col("access_time")).alias("day"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in points.select("day").distinct().collect()]
            if days and table.current().marks.get("batch_id", -1) < batch_id:
                items = table.read(days).unionByName(points).withColumn("hour", F.floor(F.col("session_start") / CHUNK_MS))
                merged = merge_intervals(items, gap_ms, ("uid", "day", "hour"))
                table.replace(merged.hint("rebalance", "day"), days, {"batch_id": batch_id})
        finally:
            points.unpersist()

    return write


def read_sessions(spark: SparkSession, path: str, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Whole sessions.  Only pieces within the gap of a full hour can go on in the
    hour beside theirs, two per visitor and hour at most; all others are complete."""
    pieces = VersionedTable(spark, path, PIECE_SCHEMA).read()
    hour = F.floor(F.col("session_start") / CHUNK_MS) * CHUNK_MS
    at_edge = (F.col("session_start") - hour <= gap_ms) | (hour + CHUNK_MS - F.col("session_end") <= gap_ms)
    joined = merge_intervals(pieces.where(at_edge), gap_ms)
    return pieces.where(~at_edge).select(*SESSION_COLUMNS).unionByName(joined.select(*SESSION_COLUMNS))


def stream_sessionize(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Sessions by the two-minute idle rule over the whole topic stream."""
    configure(spark)
    base = base or work_dir(spark, "stream_sessionize")
    path = f"{base}/sessions"
    q = (sources.topic_stream(spark, root).writeStream.foreachBatch(session_batch_writer(spark, path))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.FLOW_TRIGGER).start())
    runner.drain(q)
    return read_sessions(spark, path)
