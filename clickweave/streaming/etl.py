"""The streaming ETL: beacon topic records are parsed, validated and
geolocated with exactly the batch rules.

One ``foreachBatch`` writer produces, per micro-batch, the accepted events,
the quarantine of refused records and per-partition record counts, each into
a folder owned by the batch id (a replayed batch overwrites its own folders).

The day-partitioned event store can follow the stream.  Late events touch whole
days of it, so it is not merged in every batch: the batches' event folders are
its inbox, and every :data:`MERGE_EVERY` batches the new ones are merged at once.
The store's commit names the last batch it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import geo, parse, store
from clickweave.plans.ingest import accepted_events, range_index
from clickweave.runtime import configure, work_dir
from clickweave.sinks.partitions import path_exists
from clickweave.streaming import runner, sources

STREAM_EVENT_COLUMNS = ("partition", "offset", "access_time", "day", "ip", "en", "uid", "sid", "b_n", "os_n",
                        "kw", "gid", "country", "province", "city")
EVENT_FILE_SCHEMA = ("partition int, offset long, access_time long, day date, ip string, en string, uid string, sid string, "
                     "b_n string, os_n string, kw string, gid string, country string, province string, city string, "
                     "params map<string, string>")
#: Batches whose events are merged into the event store together.
MERGE_EVERY = 60


def accepted_stream_events(lines: DataFrame, index: geo.RangeIndex) -> DataFrame:
    """Accepted, geolocated events of a record stream; repeats kept.

    A stream-static left join against the broadcast or bucketed range index.
    """
    classified = parse.classify_lines(lines, observation="stream_beacon_lines")
    return accepted_events(classified, index)


@dataclass(frozen=True)
class EtlPaths:
    events: str
    quarantine: str
    audit: str
    checkpoint: str
    store: str | None = None


def etl_paths(base: str, with_store: bool = False) -> EtlPaths:
    return EtlPaths(f"{base}/events", f"{base}/quarantine", f"{base}/audit", f"{base}/checkpoint",
                    f"{base}/event_store" if with_store else None)


def _batch_writer(spark: SparkSession, index: geo.RangeIndex, paths: EtlPaths, merge_every: int = MERGE_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = parse.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            folder = f"batch_id={batch_id}"
            events = accepted_events(classified, index)
            columns = (*STREAM_EVENT_COLUMNS, "params") if paths.store else STREAM_EVENT_COLUMNS
            events.select(*columns).write.mode("overwrite").parquet(f"{paths.events}/{folder}")
            (parse.rejected(classified).select("partition", "offset", "value", "reject_reason")
             .write.mode("overwrite").parquet(f"{paths.quarantine}/{folder}"))
            (classified.groupBy("partition").agg(
                F.count(F.lit(1)).alias("input_records"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
            ).write.mode("overwrite").parquet(f"{paths.audit}/{folder}"))
        finally:
            classified.unpersist()
        if paths.store and (batch_id + 1) % merge_every == 0:
            merge_arrivals(spark, paths, batch_id)

    return write


def merge_arrivals(spark: SparkSession, paths: EtlPaths, last: int | None = None) -> None:
    """Merge the events of finished batches, up to ``last``, that the store does
    not hold yet.  Without ``last`` no query may be writing."""
    merged = store.event_table(spark, paths.store).current().marks.get("batch_id", -1)
    folders, batch_id = [], merged + 1
    while (last is None or batch_id <= last) and path_exists(spark, f"{paths.events}/batch_id={batch_id}/_SUCCESS"):
        folders.append(f"{paths.events}/batch_id={batch_id}")
        batch_id += 1
    if folders:
        events = spark.read.schema(EVENT_FILE_SCHEMA).parquet(*folders)
        store.load_events(spark, events, paths.store, {"batch_id": batch_id - 1})


def start_stream_etl(spark: SparkSession, records: DataFrame, index: geo.RangeIndex, paths: EtlPaths,
                     trigger: str = runner.FLOW_TRIGGER, merge_every: int = MERGE_EVERY):
    """Start the ETL query over ``records`` (topic columns)."""
    return (records.writeStream.foreachBatch(_batch_writer(spark, index, paths, merge_every))
            .option("checkpointLocation", paths.checkpoint)
            .trigger(processingTime=trigger)
            .start())


def run_stream_etl(spark: SparkSession, root: str, with_store: bool = False,
                   base: str | None = None) -> EtlPaths:
    """Run the ETL over the stored topic until it is caught up, the store included."""
    configure(spark)
    paths = etl_paths(base or work_dir(spark, "stream_etl"), with_store)
    runner.drain(start_stream_etl(spark, sources.topic_stream(spark, root), range_index(spark, root), paths))
    if with_store:
        merge_arrivals(spark, paths)
    return paths


def _batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, geolocated events of the beacon topic read as a stream."""
    return _batches(spark, run_stream_etl(spark, root).events)


def stream_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Refused topic records with their reason, from the streaming ETL."""
    return _batches(spark, run_stream_etl(spark, root).quarantine)


def stream_etl_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records read, refused and accepted per topic partition."""
    audit = _batches(spark, run_stream_etl(spark, root).audit)
    return audit.groupBy("partition").agg(
        F.sum("input_records").cast("long").alias("input_records"),
        F.sum("rejected").cast("long").alias("rejected"),
    ).withColumn("output_records", F.col("input_records") - F.col("rejected"))


def stream_to_event_store(spark: SparkSession, root: str) -> DataFrame:
    """The event store after loading the accepted topic stream into an empty store."""
    paths = run_stream_etl(spark, root, with_store=True)
    return store.read_store(spark, paths.store)


def stream_log_lines(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The topic copied record by record through a file sink with a
    checkpoint: no (partition, offset) is lost or written twice on restart."""
    configure(spark)
    base = base or work_dir(spark, "stream_log_lines")
    q = (sources.topic_stream(spark, root).select("partition", "offset", "timestamp", "value")
         .writeStream.format("parquet").option("path", f"{base}/lines")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.FLOW_TRIGGER).start())
    runner.drain(q)
    return spark.read.parquet(f"{base}/lines")


def union_streams(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Folder log lines and topic records merged into one stream of lines."""
    configure(spark)
    base = base or work_dir(spark, "union_streams")
    logs = sources.table_stream(spark, root, "access_log", "log_day date, value string")
    topic = sources.topic_stream(spark, root)
    merged = logs.select(F.lit("access_log").alias("source"), "value").unionByName(
        topic.select(F.lit("beacon_topic").alias("source"), "value"))
    q = (merged.writeStream.format("parquet").option("path", f"{base}/lines")
         .option("checkpointLocation", f"{base}/checkpoint").start())
    runner.drain(q)
    return spark.read.parquet(f"{base}/lines")
