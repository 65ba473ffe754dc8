"""Word counts per micro-batch of a text stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickweave.runtime import configure, work_dir
from clickweave.streaming import runner, sources

DOCUMENT_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])


def words(text: Column) -> Column:
    """Words split on the single space: inner empty words are kept as '',
    trailing empty words dropped; tabs and newlines do not separate."""
    body = F.regexp_replace(text, r" +\z", "")
    return F.when(body != "", F.split(body, " "))


def batch_word_counts(texts: DataFrame, col: str = "text") -> DataFrame:
    return texts.select(F.explode(words(F.col(col))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def stream_word_count(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Counts of each micro-batch on its own, every two seconds; each batch's
    counts go to their own folder, so a replay rewrites them."""
    configure(spark)
    base = base or work_dir(spark, "stream_word_count")
    docs = sources.table_stream(spark, root, "documents", DOCUMENT_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts.write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}")

    q = (docs.select("text").writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(processingTime=runner.WORD_COUNT_TRIGGER).start())
    runner.drain(q)
    schema = StructType([StructField("word", StringType()), StructField("count", LongType()),
                         StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{base}/counts/*").select("batch_id", "word", "count")
