"""The published star schema of daily traffic: two dimensions and the fact.

Published members are never rewritten: new ones are appended with ids above all
earlier ones, so no failure can lose or change an id.  The fact changes in one
commit per run and is written last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clickweave.operators import dimensions
from clickweave.sinks.versioned import VersionedTable

FACT_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("date_dimension_id", "location_dimension_id", *dimensions.FACT_MEASURES)]
    + [StructField("created", DateType())])


class StarSchema:
    """The tables under ``path``; the fact is partitioned by ``created``."""

    TABLES = ("dimension_date", "dimension_location", "stats_location_flow")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.dates, self.locations, fact = (f"{path}/{name}" for name in self.TABLES)
        self.fact = VersionedTable(spark, fact, FACT_SCHEMA, "created")

    def seed(self, dim_date: DataFrame, dim_location: DataFrame, fact: DataFrame) -> None:
        """Start from tables published earlier.  A later run goes on from its
        own: the fact is written last, so where it is there, all are."""
        if self.fact.current().number:
            return
        dim_date.write.mode("overwrite").parquet(self.dates)
        dim_location.write.mode("overwrite").parquet(self.locations)
        self.fact.replace(fact, None)

    def _extended(self, path: str, missing: DataFrame, numbered) -> DataFrame:
        """The dimension at ``path`` after appending the ``missing`` members."""
        current = self.spark.read.parquet(path)
        if not missing.isEmpty():
            new = numbered(current, missing)
            typed = new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema])
            typed.coalesce(1).write.mode("append").parquet(path)  # one file: all new members or none
        return self.spark.read.parquet(path)

    def members(self, flow: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both dimensions, extended by the days and locations of ``flow``."""
        days, places = dimensions.date_dimension(flow), dimensions.location_members(flow)
        dates, locations = self.spark.read.parquet(self.dates), self.spark.read.parquet(self.locations)
        return (self._extended(self.dates, dimensions.missing_dates(dates, days), dimensions.numbered_dates),
                self._extended(self.locations, dimensions.missing_locations(locations, places), dimensions.numbered_locations))

    def publish(self, flow: DataFrame, days: list | None = None) -> None:
        """Insert or overwrite the fact rows of ``flow``; other rows keep their
        values.  ``days`` are the days it covers, where the caller knows them:
        then only fact rows of these days are read and rewritten."""
        known = (self.spark.read.parquet(path) for path in (self.dates, self.locations))
        updates = dimensions.flow_fact(flow, *known, how="left").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            unknown = updates.where("date_dimension_id IS NULL OR location_dimension_id IS NULL")
            if not unknown.isEmpty():
                members = self.members(unknown.withColumnRenamed("calendar", "day"))
                updates.unpersist()
                updates = dimensions.flow_fact(flow, *members).persist(StorageLevel.MEMORY_AND_DISK)
            fact = dimensions.upsert_fact(self.fact.read(days), updates)
            self.fact.replace(fact.coalesce(1) if days else fact.hint("rebalance", "created"), days)
        finally:
            updates.unpersist()

    def fact_with_names(self) -> DataFrame:
        return dimensions.fact_with_names(self.fact.read(), self.spark.read.parquet(self.dates), self.spark.read.parquet(self.locations))
