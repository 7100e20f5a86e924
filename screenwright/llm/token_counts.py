"""Counting the tokens of documents in flat token files.

Such a file is token ids of fixed width, one after the other, each document closed by a separator
id, without any index. Files are read in blocks; a document may begin in one and end in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwright.llm.tables import written

_SCANNED = "file string, block long, size long, ends array<long>"
_GROUP = 1024  # blocks whose sums are added up together


def read_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """``file``, ``block`` (from 0) and ``tokens`` of the files in ``path``, cut every
    ``block_bytes`` bytes, which must be a multiple of the ids' width. A file is read by one task,
    so files should be no larger than a task can hold (2 GB at most)."""
    files = spark.read.format("binaryFile").load(path)
    at = F.explode(F.sequence(F.lit(0), F.greatest(F.floor((F.col("length") - 1) / block_bytes), F.lit(0)).cast("int")))
    return files.select(F.col("path").alias("file"), "content", at.alias("block")).select(
        "file", F.col("block").cast("long").alias("block"),
        F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("tokens"))


def _before(rows: DataFrame, column: str, total, name: str) -> DataFrame:
    """``rows`` with ``total`` of ``column`` over all earlier blocks of the file as ``name``.

    The scan runs within groups of blocks and then over the groups' totals, so no task gets all
    blocks of a large file.
    """
    earlier = (Window.unboundedPreceding, -1)
    inside = total(column).over(Window.partitionBy("file", "group").orderBy("block").rowsBetween(*earlier))
    groups = rows.groupBy("file", "group").agg(total(column).alias("all")).select(
        "file", "group", total("all").over(Window.partitionBy("file").orderBy("group").rowsBetween(*earlier))
        .alias("outside"))
    both: Column = F.array_compact(F.array("inside", "outside"))
    value = F.array_max(both) if total is F.max else F.aggregate(both, F.lit(0).cast("long"), lambda a, b: a + b)
    return (rows.withColumn("inside", inside).join(groups, ["file", "group"])
            .withColumn(name, value).drop("inside", "outside"))


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """``file``, ``document`` (its place in the file, from 0), ``start`` (ids before it) and
    ``n_tokens`` (without the separator) of every document in ``blocks``.

    ``blocks`` has ``file``, ``block`` and ``tokens``, ids of NumPy type ``dtype``. Each block is
    searched for separators on its own; sums over the blocks before it then say where it begins
    in the file and where its first document does. Ids after a file's last separator are one more
    document. Empty files have none.
    """
    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = [np.frombuffer(tokens or b"", dtype=dtype) for tokens in part["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["file"], part["block"], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([np.flatnonzero(x == separator) for x in ids], pa.list_(pa.int64()))],
                names=["file", "block", "size", "ends"])

    scanned = written(blocks.select("file", "block", "tokens").mapInArrow(scan, _SCANNED)
                      .withColumn("group", F.floor(F.col("block") / _GROUP))
                      .withColumn("closed", F.size("ends").cast("long")), "token-scan")
    sums = _before(scanned.drop("ends"), "size", F.sum, "offset")
    sums = _before(sums, "closed", F.sum, "documents")
    last = scanned.select("file", "block", F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = _before(sums.join(last, ["file", "block"]).withColumn("last", F.col("offset") + F.col("last")),
                   "last", F.max, "previous")
    whole = scanned.select("file", "block", "ends").join(
        sums.select("file", "block", "offset", "documents", "previous"), ["file", "block"])
    begin = F.coalesce(F.when(F.col("n") > 0, F.col("offset") + F.get("ends", F.col("n") - 1)),
                       F.col("previous"), F.lit(-1)) + 1
    closed = whole.select("*", F.posexplode("ends").alias("n", "end")).select(
        "file", (F.col("documents") + F.col("n")).alias("document"), begin.alias("start"),
        (F.col("offset") + F.col("end") - begin).alias("n_tokens"))
    open_ = sums.groupBy("file").agg(
        F.sum("closed").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"),
        F.sum("size").alias("size")).where("size > start").select(
        "file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(open_)
