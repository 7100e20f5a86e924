"""Spark session defaults and the shared storage root for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the library relies on: UTC for every date derived from a timestamp, ANSI
# arithmetic, adaptive execution (coalescing, skew-join and rebalance splitting) on.
#
# Adaptive coalescing aims at total/parallelism bytes per task but never below ``minPartitionSize``.
# At its default of 1 MB a small shuffle collapses into one task, which then writes every date folder
# of a partitioned table one file after another. Large shuffles still aim at the 64 MB advisory size.
#
# Listing a table of many date folders starts a task for each folder by default, which takes longer
# than the listing itself; here each of 64 tasks lists its share.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "screenwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``.

    On a cluster this names shared storage that survives the loss of any executor, and it must be
    set: a folder on one machine's disk would not be seen by the other executors. Only a local
    session without the setting gets a fresh temporary folder, registered for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared storage folder; the warehouse "
                             "writes its tables there")
        root = tempfile.mkdtemp(prefix="screenwright-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the storage root that no earlier run has used."""
    import uuid

    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
