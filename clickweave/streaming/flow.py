"""Continuously updated traffic counters from the beacon stream.

Every measure is kept by differences, so that a micro-batch costs what its own
records cost, however much traffic its days already hold.  The state store
counts the events of each place, of each visitor there and of each session
there.  A visitor or session met for the first time adds one to the place's
count; a session that grows beyond its only event takes one off the one-event
sessions.  The differences of a batch are added to a small table of totals in
one commit, which also names the batch: a batch replayed after a failure is not
added again.  A late event changes only its own day.  State is kept without
expiry, as the measures are cumulative per day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from clickweave.operators import flow, geo, parse
from clickweave.operators.sessions import IDLE_GAP_MS
from clickweave.plans.ingest import range_index
from clickweave.runtime import configure, work_dir
from clickweave.sinks.partitions import overwrite_partitions, read_or_empty
from clickweave.sinks.star import StarSchema
from clickweave.sinks.versioned import VersionedTable
from clickweave.sources import tables
from clickweave.streaming import runner, sources
from clickweave.streaming.etl import accepted_stream_events

PLACE = ["day", "level", "country", "province", "city"]
TOTALS_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("level", IntegerType())]
    + [StructField(c, StringType()) for c in PLACE[2:]]
    + [StructField(c, LongType()) for c in flow.MEASURES]
)
DAY_MS = 86_400_000


def one_file(counts: DataFrame) -> DataFrame:
    """The few rows of an aggregate in one partition.  They are moved there:
    ``coalesce`` would run the whole aggregate in one task, which then holds the
    memory of all its partitions at once."""
    return counts.repartition(1)


def counted(events: DataFrame) -> DataFrame:
    """The running counts of each place (``kind`` all), and of each visitor
    (uid) and session (sid) there, for a stateful query.

    ``first``, ``last`` and ``arrivals`` are the least, the greatest and the sum
    of the times, counted from the event's day, of the batches that brought the
    events.  All events of a batch share its time.
    """
    who = F.array(*[F.struct(F.lit(kind).alias("kind"), id.alias("id")) for kind, id in (
        ("all", F.lit("")), ("uid", F.col("uid")), ("sid", F.col("sid")))])
    arrived = F.unix_millis(F.current_timestamp()) - F.unix_date("day").cast("long") * DAY_MS
    rows = flow.at_levels(events, "uid", "sid", "en").select(*PLACE, "en", F.inline(who)).where(F.col("id").isNotNull())
    return rows.withColumn("arrived", arrived).groupBy(*PLACE, "kind", "id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("en") == "e_l").alias("launches"),
        F.count_if(F.col("en") == "e_pv").alias("page_views"),
        F.min("arrived").alias("first"), F.max("arrived").alias("last"), F.try_sum("arrived").alias("arrivals"))


def differences(changed: DataFrame) -> DataFrame:
    """What the changed counts of one batch add to each place's measures.

    ``nu`` and ``pv`` are totals, the others differences.  A count is new if all
    its events came with the last batch, and stood at one before if all but one did.
    """
    kind, n = F.col("kind"), F.col("events")
    new = F.col("first") == F.col("last")
    was_one = ~new & F.coalesce(F.col("arrivals") - F.col("first") == (n - 1) * F.col("last"), F.lit(False))
    return changed.groupBy(*PLACE).agg(
        F.max(F.when(kind == "all", F.col("launches"))).alias("nu"),
        F.count_if((kind == "uid") & new).alias("uv"),
        F.max(F.when(kind == "all", F.col("page_views"))).alias("pv"),
        F.count_if((kind == "sid") & new).alias("sn"),
        F.sum(F.when(kind == "sid", (n == 1).cast("long") - was_one.cast("long")).otherwise(0)).alias("on"))


def apply_differences(totals: VersionedTable, changed: DataFrame, batch_id: int) -> list:
    """Add one batch to the totals, unless that has been done; returns the days
    that it touches."""
    days = {r["day"]: r["last"] for r in changed.groupBy("day").agg(
        F.max(F.col("last") + F.unix_date("day").cast("long") * DAY_MS).alias("last")).collect()}
    marks = totals.current().marks
    if not days or marks.get("batch_id", -1) >= batch_id:
        return sorted(days)
    arrived = max(days.values())
    if arrived <= marks.get("arrived", 0):
        raise RuntimeError("the clock went back since the last batch, so new visitors cannot be told from known ones")
    both = totals.read(list(days)).unionByName(differences(changed))
    sums = {"nu": F.max, "pv": F.max}  # totals that only grow
    merged = both.groupBy(*PLACE).agg(*[sums.get(m, F.sum)(m).alias(m) for m in flow.MEASURES])
    totals.replace(one_file(merged), list(days), {"batch_id": batch_id, "arrived": arrived})
    return sorted(days)


def traffic(totals: VersionedTable, days: list | None = None) -> DataFrame:
    return totals.read(days).select(*flow.KEY, *flow.MEASURES)


def totals_table(spark: SparkSession, base: str) -> VersionedTable:
    return VersionedTable(spark, f"{base}/flow", TOTALS_SCHEMA)


def start_location_flow(spark: SparkSession, records: DataFrame, index: geo.RangeIndex, base: str,
                        on_refresh=None, trigger: str = runner.FLOW_TRIGGER):
    """Start the traffic query; ``on_refresh(flow_rows, days)`` receives the
    current rows of the touched days after each batch."""
    counts, totals = counted(accepted_stream_events(records, index)), totals_table(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist(StorageLevel.MEMORY_AND_DISK)  # the stateful plan runs once
        try:
            days = apply_differences(totals, changed, batch_id)
            if days and on_refresh is not None:
                on_refresh(traffic(totals, days), days)
        finally:
            changed.unpersist()

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=trigger).start())


def stream_location_flow(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Final daily location traffic after the whole topic stream."""
    configure(spark)
    base = base or work_dir(spark, "stream_location_flow")
    runner.drain(start_location_flow(spark, sources.topic_stream(spark, root), range_index(spark, root), base))
    return traffic(totals_table(spark, base))


def publish_flow_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The streaming traffic job publishing dimension ids and fact rows every
    five seconds; returns the final fact with natural keys."""
    configure(spark)
    base = base or work_dir(spark, "publish_flow_stream")
    star = StarSchema(spark, f"{base}/published")
    star.seed(*(tables.read_table(spark, root, name) for name in star.TABLES))
    runner.drain(start_location_flow(spark, sources.topic_stream(spark, root), range_index(spark, root), base, on_refresh=star.publish))
    return star.fact_with_names()


def stream_daily_new_users(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Launch events per day, kept current per micro-batch (update mode;
    each batch replaces the rows of the days it changed)."""
    configure(spark)
    base = base or work_dir(spark, "stream_daily_new_users")
    ev = accepted_stream_events(sources.topic_stream(spark, root), range_index(spark, root))
    counts = ev.where(F.col("en") == "e_l").groupBy("day").agg(F.count(F.lit(1)).alias("nu"))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, f"{base}/daily_new_users", ["day"])

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.FLOW_TRIGGER).start())
    runner.drain(q)
    return read_or_empty(spark, f"{base}/daily_new_users",
                         StructType([StructField("day", DateType()), StructField("nu", LongType())]))


def distinct_visitors(spark: SparkSession, visits: DataFrame, key: str, name: str, base: str) -> DataFrame:
    """Exact distinct ``uid`` per ``key`` of a stream, as ``name``.

    The state store lets each (key, uid) pair through once, so a batch only
    stores how many new pairs each key got, in a folder owned by the batch id,
    and a key's visitors are the sum over the batches.
    """
    pairs = visits.select(key, "uid").dropDuplicates([key, "uid"])
    schema = StructType([visits.schema[key], StructField(name, LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        one_file(batch.groupBy(key).agg(F.count(F.lit(1)).alias(name))).write.mode("overwrite").parquet(f"{base}/new_visitors/batch_id={batch_id}")

    q = (pairs.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.FLOW_TRIGGER).start())
    runner.drain(q)
    return read_or_empty(spark, f"{base}/new_visitors", schema).groupBy(key).agg(F.sum(name).alias(name))


def stream_daily_uv(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Exact distinct visitors per day from the stream."""
    configure(spark)
    ev = accepted_stream_events(sources.topic_stream(spark, root), range_index(spark, root))
    return distinct_visitors(spark, ev, "day", "uv", base or work_dir(spark, "stream_daily_uv"))


def minutes_online(events: DataFrame, idle_ms: int = IDLE_GAP_MS) -> DataFrame:
    """``minute`` and ``uid`` for each full minute at which the visitor of an
    event is on the site: from the event until the idle limit has passed."""
    at, minute = F.col("access_time"), F.lit(60_000)
    first, last = F.ceil(at / minute), F.floor((at + idle_ms) / minute)
    online = F.explode(F.when(first <= last, F.sequence(first, last)))
    return events.select("uid", online.alias("_minute")).select("uid", F.timestamp_seconds(F.col("_minute") * 60).alias("minute"))


def stream_visitors_online(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Visitors on the site at each minute, current after every micro-batch.
    Location plays no part, so events are only parsed."""
    configure(spark)
    events = parse.accepted(parse.classify_lines(sources.topic_stream(spark, root), observation="stream_online_lines"))
    return distinct_visitors(spark, minutes_online(events), "minute", "visitors", base or work_dir(spark, "stream_visitors_online"))


def stream_geo_miss_summary(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per event day, accepted topic events and those no address range
    matched, kept current per micro-batch (update mode; each batch replaces
    the rows of the days it changed)."""
    configure(spark)
    base = base or work_dir(spark, "stream_geo_miss_summary")
    ev = accepted_stream_events(sources.topic_stream(spark, root), range_index(spark, root))
    counts = ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("country") == geo.UNKNOWN).alias("unmatched"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, f"{base}/geo_miss", ["day"])

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.FLOW_TRIGGER).start())
    runner.drain(q)
    schema = StructType([StructField("day", DateType()), StructField("events", LongType()),
                         StructField("unmatched", LongType())])
    out = read_or_empty(spark, f"{base}/geo_miss", schema)
    return out.withColumn("unmatched_share", F.col("unmatched") / F.col("events"))
