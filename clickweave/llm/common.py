"""Expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.runtime import work_dir

#: The characters between words.
BLANKS = r"[\x20\x09-\x0D]"


def text_of(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters that are not blank."""
    return F.array_remove(F.split(text, BLANKS + "+", -1), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body (or a lambda inside it) reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: an intermediate
    that several branches read and that a lost executor does not take along."""
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for the time of a ``with`` block, which has to write what it
    makes of the table: its folder is deleted at the end."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, f"llm/{name}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def version_of(key: str, text: str, *others: str) -> Column:
    """What tells a row from others where a key stands for several texts or is
    null: the key, its text's hash and ``others``.  Null keys sort last."""
    return F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.sha2(text_of(text), 256).alias("blob"),
                    *[F.col(c).alias(f"other_{i}") for i, c in enumerate(others)])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
