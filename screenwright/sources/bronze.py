"""Bronze: the raw fetch tables, partitioned by snapshot date, loaded one date at a time."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.schemas import ENVELOPE, ENVELOPE_COLUMNS


def bronze_table_path(root: str, endpoint: str) -> str:
    return f"{root.rstrip('/')}/raw_{endpoint}"


def partition_path(table: str, date: dt.date | str) -> str:
    return f"{table.rstrip('/')}/snapshot_date={date}"


def overwrite_partition(df: DataFrame, table: str, date: dt.date | str) -> int:
    """Replace exactly one date partition of ``table`` with ``df`` and return its row count.

    The rows are parsed and counted before anything is written, so input that fails to parse
    (a malformed landed line, say) raises with the table unchanged. The partition folder is then
    written in overwrite mode: an empty ``df`` leaves the date with zero rows, and other dates'
    folders are never touched. Re-running the same load gives the same partition.
    """
    staged = df.select(*ENVELOPE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = staged.count()
        (staged.drop("snapshot_date").hint("rebalance").sortWithinPartitions("ticker", "ingested_at")
         .write.mode("overwrite").parquet(partition_path(table, date)))
    finally:
        staged.unpersist()
    return n


def read_bronze(spark: SparkSession, table: str, date: dt.date | str | None = None) -> DataFrame:
    """The Bronze table (or one date of it) in the envelope schema.

    The date is a partition column, so a date filter prunes folders instead of scanning them.
    """
    schema = ENVELOPE
    df = spark.read.schema(schema).option("basePath", table).parquet(table)
    df = df.select(*ENVELOPE_COLUMNS)
    if date is not None:
        df = df.where(F.col("snapshot_date") == F.lit(date).cast("date"))
    return df


def load_all_dates(raw: DataFrame, table: str) -> None:
    """Load every snapshot date of ``raw`` into Bronze in one job, one folder per date.

    Dynamic partition overwrite replaces the dates present in ``raw`` and leaves others alone.
    Rows are rebalanced on the date, so a date with far more payload bytes than the others (the
    first fetch carries five years of bars) is split by adaptive execution over several tasks,
    without a sampling pass over the payloads.
    """
    (raw.select(*ENVELOPE_COLUMNS)
     .hint("rebalance", "snapshot_date")
     .sortWithinPartitions("snapshot_date", "ticker", "ingested_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(table))
