"""Exact duplicates found through a hash index kept as files in shared storage."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.llm.tables import texts_of, written

_KEY_BITS = 64


def split_buckets(rows: np.ndarray, bucket_rows: int) -> np.ndarray:
    """The bucket of each cell of an extendible-hash directory, named by its first cell.

    ``rows`` counts the keys of each of ``2^d`` equal ranges of hash values. The directory starts
    as one bucket and doubles ``d`` times; each time the buckets over ``bucket_rows`` split in two
    while the others keep covering both of their halves.
    """
    depth_limit = int(math.log2(len(rows)))
    depth = np.zeros(len(rows), dtype=np.int64)
    for d in range(depth_limit):
        ranges = rows.reshape(1 << d, -1)
        overfull = np.repeat(ranges.sum(axis=1) > bucket_rows, ranges.shape[1])
        depth[overfull & (depth == d)] = d + 1
    cells = np.arange(len(rows))
    return cells >> (depth_limit - depth) << (depth_limit - depth)


@dataclass(frozen=True)
class Index:
    """``entries``, one for each distinct text, and the directory that says which bucket holds a
    hash: ``cells`` names the bucket of each range of 2^(64 - ``depth``) hashes."""

    entries: DataFrame
    cells: DataFrame
    depth: int

    def bucketed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket of their ``key``. The directory is small (see
        :func:`build_index`), so every task gets it whole."""
        return rows.withColumn("cell", F.shiftrightunsigned("key", _KEY_BITS - self.depth)).join(
            F.broadcast(self.cells), "cell").drop("cell")


def build_index(texts: DataFrame, bucket_rows: int = 200_000, most_buckets: int = 4096) -> Index:
    """The index over ``texts`` (``doc_id``, ``text``).

    An entry has the text's 64-bit hash (``key``), its SHA-256 (``digest``), the largest
    ``doc_id`` that holds it (``keep_id``) and the number of rows (``group_size``). Texts are
    grouped by hash and by their own bytes, so different texts under one hash stay a chain of
    separate entries. Copies collapse in each task before anything is shuffled. Each bucket is
    written by one owner task, in key order. Buckets aim at ``bucket_rows`` entries, more in a very
    large corpus, so that about ``most_buckets`` are enough and the directory stays small.
    """
    entries = written(
        texts.groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"), "exact-entries")
    total = entries.count()
    bucket_rows = max(bucket_rows, total // most_buckets)
    depth = max(0, math.ceil(math.log2(max(1, total) / bucket_rows))) + 3
    rows = np.zeros(1 << depth, dtype=np.int64)
    for at, n in entries.groupBy(F.shiftrightunsigned("key", _KEY_BITS - depth)).count().toLocalIterator():
        rows[at] = n
    cells = entries.sparkSession.createDataFrame(
        list(enumerate(split_buckets(rows, bucket_rows).tolist())), "cell long, bucket long")
    index = Index(entries, cells, depth)
    return replace(index, entries=written(
        index.bucketed(entries).repartition("bucket").sortWithinPartitions("bucket", "key"), "exact-index"))


def exact_duplicates(docs: DataFrame, bucket_rows: int = 200_000) -> DataFrame:
    """Which documents hold a text that a later document repeats.

    One row for each row of ``docs``: ``doc_id``, ``keep_id`` (of equal texts, the largest
    ``doc_id``), ``group_size``, ``kept`` (whether this document is the one that stays) and
    ``text_sha256``. Texts are equal when their bytes are; NULL counts as the empty text. Rows
    that share both ``doc_id`` and text can't be told apart and all count as kept; a row without
    ``doc_id`` is kept only if no row of its group has one.

    The directory sends each document to the bucket that must hold its text; there it meets the
    entry with its hash and digest.
    """
    texts = texts_of(docs)
    probes = texts.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    index = build_index(texts, bucket_rows)
    return (index.bucketed(probes).join(index.entries, ["bucket", "key", "digest"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
