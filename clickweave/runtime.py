"""Session settings and shared work folders.

Jobs that write (event store, result tables, stream sinks and checkpoints)
place their files under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing goes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect.  Expressions do not depend on the
    time zone; it is pinned so that displayed timestamps read as UTC."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    ``spark.checkpoint.dir`` first, then a checkpoint folder already set on
    the context, and last a folder under the session's warehouse directory,
    the storage the session itself is configured to write managed tables to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_clickweave_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/clickweave/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its
    lineage, for an intermediate read by several branches of a plan."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
