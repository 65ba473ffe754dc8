"""Open carts kept current from the beacon stream.

Each micro-batch writes its cart steps into a folder named by the batch id, so
a batch does work for its own records only and a replayed one replaces its own
folder.  Every ``FOLD_EVERY`` batches the steps so far are folded into the open
additions and last orders, from which readers then start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.operators import carts, parse
from clickweave.runtime import configure, work_dir
from clickweave.sinks.partitions import read_or_empty
from clickweave.streaming import runner, sources

FOLD_EVERY = 100
BATCH_SCHEMA = StructType([*carts.STEP_SCHEMA.fields, StructField("batch_id", LongType())])


def last_fold(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The batch id of the latest complete fold, of those ``before`` a batch."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/folds/upto=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    ids = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
    return max((i for i in ids if before is None or i < before), default=None)


def read_steps(spark: SparkSession, base: str, before: int | None = None) -> DataFrame:
    """All that matters of the steps written under ``base``: the last fold and
    the batches since."""
    fold = last_fold(spark, base, before)
    steps = read_or_empty(spark, f"{base}/steps", BATCH_SCHEMA)
    if fold is None:
        return steps.drop("batch_id")
    folded = spark.read.schema(carts.STEP_SCHEMA).parquet(f"{base}/folds/upto={fold}")
    return steps.where(F.col("batch_id") > fold).drop("batch_id").unionByName(folded)


def start_open_carts(spark: SparkSession, records: DataFrame, base: str, trigger: str = runner.FLOW_TRIGGER):
    """Start the query that keeps the carts under ``base``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        steps = carts.cart_steps(parse.accepted(parse.classify_lines(batch)))
        steps.write.mode("overwrite").parquet(f"{base}/steps/batch_id={batch_id}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            carts.fold_steps(read_steps(spark, base, before=batch_id)).write.mode("overwrite").parquet(
                f"{base}/folds/upto={batch_id}")

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
            .trigger(processingTime=trigger).start())


def stream_open_carts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Every visitor's cart additions since the last order, after the whole topic."""
    configure(spark)
    base = base or work_dir(spark, "stream_open_carts")
    runner.drain(start_open_carts(spark, sources.topic_stream(spark, root), base))
    return carts.open_carts(read_steps(spark, base))
