"""Materialised warehouse tables: full rebuilds written as Parquet, partitioned and clustered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = (), split_values: bool = True) -> None:
    """Fully rebuild a table at ``path``.

    A partitioned table is shuffled with a ``rebalance`` on its partition columns: each value's
    rows meet in one task, so a task writes one file per value instead of one per value per input
    split, and adaptive execution splits a value holding a large share of the rows (the first
    weekly fetch carries five years of bars) into several tasks and merges small ones. Unlike a
    range partitioning it needs no sampling pass, which would run the whole upstream plan, JSON
    parsing included, a second time. Files are sorted by the partition and clustering columns, so
    Parquet min/max statistics skip row groups on ticker and date filters.

    With ``split_values`` off, each value stays in one task. Spark then leaves the shuffle out when the
    rows already lie by the partition columns.
    """
    out = df
    keys = [*partition_by, *cluster_by]
    if partition_by:
        out = out.hint("rebalance", *partition_by) if split_values else out.repartition(*partition_by)
    if keys:
        out = out.sortWithinPartitions(*keys)
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no table has been written there yet.

    A write that stopped before committing leaves only hidden ``_temporary`` files, which a read
    ignores, so a half-written table counts as not written.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
