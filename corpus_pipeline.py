"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame.  All but the last
return the columns of ``documents``.  ``run`` writes each stage's result to the
shared work folder and hands it to the next, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.llm import mixing, packing, quality, secrets, simhash
from clickweave.llm.common import stored
from clickweave.runtime import work_dir
from clickweave.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Secrets are replaced by the name of their kind; all documents stay."""
    return secrets.redact(docs, work_dir(spark, "secret_ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are repeated or left out so that sources meet their targets."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token pieces of all documents, with their ids, and their places in
    sequences of fixed size."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
