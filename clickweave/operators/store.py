"""The event store: one row per (access_time, uid, en), partitioned by day.

Loading is a merge: new events are unioned with the stored rows of the days
they touch, each key keeps its greatest row, and only those days are replaced,
all in one commit.  The merge is commutative and idempotent, so loads in any
order, and reruns, give the same store; a load that breaks off changes nothing.

Rows keep every request parameter: the analysis columns, ``url``, ``ref``, and
all others in ``params``.  Within a day they are ordered by time across files,
so that a short time range reads few row groups.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from clickweave.functions.time import utc_day
from clickweave.sinks.versioned import VersionedTable

STORE_KEY = ("access_time", "uid", "en")
# Among rows sharing the key the greatest by these columns wins (strings by
# code point, nulls lowest); the other parameters break any remaining tie.
WINNER_ORDER = ("sid", "gid", "kw", "b_n", "os_n", "ip", "url", "ref", "country", "province", "city")
STORE_COLUMNS = ("access_time", "uid", "en", "day", "sid", "gid", "kw", "b_n", "os_n", "ip",
                 "country", "province", "city")
REQUEST_COLUMNS = (*STORE_COLUMNS, "url", "ref", "params")
#: Parameters that a column of the store always holds unchanged.
IN_COLUMNS = ("en", "uid", "sid", "b_n", "os_n", "url", "ref")

TABLE_SCHEMA = StructType(
    [StructField("access_time", LongType()), StructField("uid", StringType()), StructField("en", StringType()),
     StructField("day", DateType())]
    + [StructField(c, StringType()) for c in REQUEST_COLUMNS[4:-1]]
    + [StructField("params", MapType(StringType(), StringType()))]
)
STORE_SCHEMA = StructType([TABLE_SCHEMA[c] for c in STORE_COLUMNS])


def other_params(events: DataFrame) -> Column:
    """The parameters that no column of the store holds: from the map of a
    parsed line, or else from columns that the store does not have."""
    if "params" in events.columns:
        return F.map_filter("params", lambda k, v: ~k.isin(*IN_COLUMNS))
    names = [f.name for f in events.schema if isinstance(f.dataType, StringType) and f.name not in (*REQUEST_COLUMNS, "row_key")]
    pairs = [F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in names]
    return F.map_from_entries(F.filter(F.array(*pairs), lambda p: p["value"].isNotNull())) if pairs else F.lit(None)


def store_rows(events: DataFrame) -> DataFrame:
    """Events projected to the store's columns, ``day`` from ``access_time``.
    ``url`` and ``ref`` come from columns, from the parameters, or are null."""
    def named(c: str) -> Column:
        if c in events.columns:
            return F.col(c)
        return F.try_element_at("params", F.lit(c)) if "params" in events.columns else F.lit(None)

    values = {c: named(c) for c in REQUEST_COLUMNS} | {"day": utc_day(F.col("access_time")), "params": other_params(events)}
    return events.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields])


def merge_events(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest by :data:`WINNER_ORDER`."""
    ordered = F.struct(*WINNER_ORDER, F.sort_array(F.map_entries("params")).alias("_params"))
    merged = rows.groupBy(*STORE_KEY).agg(F.max(ordered).alias("_row"))
    return merged.select(*STORE_KEY, utc_day(F.col("access_time")).alias("day"), *[f"_row.{c}" for c in WINNER_ORDER],
                         F.map_from_entries("_row._params").alias("params")).select(*REQUEST_COLUMNS)


def event_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, TABLE_SCHEMA)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return event_table(spark, path).read().select(*STORE_COLUMNS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The stored events with all their request parameters."""
    return event_table(spark, path).read()


def load_events(spark: SparkSession, events: DataFrame, path: str, marks: dict | None = None,
                kept: bool = False) -> list:
    """Merge ``events`` into the store at ``path``; returns the touched days.

    Rows are dealt out by time, which the merge can use as it is, so they move
    once; each task then writes one stretch of time.  The events are read for
    their days, for their times and for the merge.  They are persisted for that,
    unless they are ``kept``: cheap to read again, from a table or what the
    caller has persisted.
    """
    table = event_table(spark, path)
    new = store_rows(events)
    if not kept:
        new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = sorted(r[0] for r in new.select("day").distinct().collect())
        if days:
            rows = new.unionByName(table.read(days)).repartitionByRange("access_time")
            table.replace(merge_events(rows).sortWithinPartitions("day", "access_time"), days, marks)
        return days
    finally:
        if not kept:
            new.unpersist()


def scan_events(spark: SparkSession, path: str, start_ms: int, end_ms: int) -> DataFrame:
    """Stored events with ``start_ms <= access_time < end_ms``.

    The bounds become a filter on the ``day`` partition column, so only the
    days of the window are read, and a time filter that Parquet applies to its
    row groups.
    """
    df = read_store(spark, path)
    if start_ms < end_ms:
        df = df.where(F.col("day").between(utc_day(F.lit(start_ms)), utc_day(F.lit(end_ms - 1))))
    at = F.col("access_time")
    return df.where((at >= F.lit(start_ms)) & (at < F.lit(end_ms)))
