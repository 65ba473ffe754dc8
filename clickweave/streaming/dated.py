"""Streamed events placed by the address file in force when they happened.

Editions of the file lie beside each other, each in a folder that names the
time from which it holds.  Every micro-batch looks which editions there are, so
a new one needs no restart, and an event that arrives late is still placed by
the edition of its own time.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import geo, parse
from clickweave.streaming import runner

COLUMNS = ("partition", "offset", "access_time", "ip", "edition", "country", "province", "city")


def publish_edition(lines: DataFrame, path: str, valid_from: int) -> None:
    """Add an edition that holds from ``valid_from`` (epoch milliseconds) until
    the next one.  Publish it before that time: events already placed stay."""
    lines.select("value").write.parquet(f"{path}/valid_from={valid_from}")


class Editions:
    """The editions under ``path``.  Each is read and checked once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._index = spark, path, {}

    def starts(self) -> list[int]:
        """From when each complete edition holds, ascending."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/valid_from=*/_SUCCESS")) or []
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in done)

    def index(self, start: int) -> geo.RangeIndex:
        if start not in self._index:
            rules = geo.parse_ip_rules(self.spark.read.parquet(f"{self.path}/valid_from={start}"))
            self._index[start] = geo.build_range_index(rules)
        return self._index[start]

    def place(self, events: DataFrame) -> DataFrame:
        """``events`` with ``edition``, counted from 1, and their location in it.
        Events from before the first edition are placed by the first."""
        starts, at = self.starts(), F.col("access_time")
        if not starts:
            raise FileNotFoundError(f"no edition of the address file under {self.path}")
        first, last = events.agg(F.min(at), F.max(at)).first()
        used = range(len(starts)) if first is None else range(max(0, bisect_right(starts, first) - 1), max(1, bisect_right(starts, last)))
        placed = None
        for i in used:
            own = events
            if i > 0:
                own = own.where(at >= starts[i])
            if i + 1 < len(starts):
                own = own.where(at < starts[i + 1])
            part = geo.geolocate(own.withColumn("edition", F.lit(i + 1)), self.index(starts[i]))
            placed = part if placed is None else placed.unionByName(part)
        return placed


def start_dated_locations(spark: SparkSession, records: DataFrame, editions_path: str, base: str, trigger: str = runner.FLOW_TRIGGER):
    """Start the query; each batch replaces its own folder under ``<base>/events``."""
    editions = Editions(spark, editions_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        events = parse.accepted(parse.classify_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            editions.place(events).select(*COLUMNS).write.mode("overwrite").parquet(f"{base}/events/batch_id={batch_id}")
        finally:
            events.unpersist()

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
            .trigger(processingTime=trigger).start())


def dated_locations(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/events").select(*COLUMNS)
