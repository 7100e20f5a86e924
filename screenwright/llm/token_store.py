"""Compressed token files: documents' ids in order of ``doc_id``, coded in independent blocks.

A store is a folder with two Parquet tables. ``frequencies`` has the count of every id, from which
writers and readers build the same code table. ``blocks`` has the coded blocks (see
:mod:`screenwright.llm.ans`) with the documents in each, so any task can decode any block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwright.llm import ans
from screenwright.llm.tables import written

BLOCK_TOKENS = 1 << 20
_BLOCK = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("words", pa.binary()),
                    ("lanes", pa.int32()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
                    ("checksum", pa.int64())])
_BLOCK_DDL = ("part long, block long, start long, n_tokens long, doc_ids array<long>, ends array<long>, words binary, "
              "lanes int, states binary, places array<long>, checksum long")


def id_arrays(ids: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Ids of several documents as one binary value each, little-endian unsigned 32-bit numbers."""
    return pa.BinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.append(0, 4 * ends).astype("<i8")), pa.py_buffer(ids.astype("<u4", copy=False))]).cast(pa.binary())


def _ids(values: list[bytes | None], dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in values), dtype=dtype)


def count_ids(documents: DataFrame, dtype: str = "<u4") -> DataFrame:
    """``id`` and ``count`` of every token id in ``token_ids``; tasks add up their own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                more = np.bincount(_ids(batch["token_ids"].slice(at, 1000).to_pylist(), dtype), minlength=len(seen))
                more[:len(seen)] += seen
                seen = more
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(seen[found])], names=["id", "count"])

    return documents.select("token_ids").mapInArrow(count, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count"))


def _code_table(spark: SparkSession, path: str) -> ans.Frequencies:
    """The store's code table: one entry for each id of the vocabulary, whatever the corpus."""
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").toArrow()
    return ans.Frequencies(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_store(documents: DataFrame, path: str, dtype: str = "<u4", block_tokens: int = BLOCK_TOKENS) -> None:
    """Write ``documents`` (``doc_id``, ``token_ids`` of NumPy type ``dtype``) to a new store at
    ``path``.

    Documents are sorted by ``doc_id``, those without one first; rows with the same one follow
    each other in an order given by their ids' hash, so even many such rows spread over tasks. A
    block holds whole documents, at least ``block_tokens`` ids except for a task's last one. NULL
    ids count as none.
    """
    spark = documents.sparkSession
    rows = written(documents.select("doc_id", "token_ids"), "token-ids")
    count_ids(rows, dtype).coalesce(1).write.parquet(f"{path}/frequencies")
    table, width = _code_table(spark, path), np.dtype(dtype).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            found = ans.encode(_ids(held, dtype), table)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "start": start, "n_tokens": found.count, "doc_ids": doc_ids,
                "ends": np.cumsum([len(x) // width for x in held]), "words": found.words.tobytes(),
                "lanes": found.states.shape[1], "states": found.states.tobytes(), "places": found.places,
                "checksum": found.checksum}], schema=_BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["token_ids"].to_pylist()):
                doc_ids.append(doc_id)
                held.append(ids or b"")
                size += len(held[-1]) // width
                if size >= block_tokens:
                    yield close()
                    doc_ids, held, block, start, size = [], [], block + 1, start + size, 0
        if doc_ids:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("token_ids")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, _BLOCK_DDL)
     .write.parquet(f"{path}/blocks"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (little-endian
    unsigned 32-bit numbers) of every document in the store at ``path``. A block whose ids don't match its checksum is an error."""
    blocks, table = spark.read.parquet(f"{path}/blocks"), _code_table(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = ans.decode(ans.Block(
                    b["n_tokens"], np.frombuffer(b["words"], dtype="<u4"),
                    np.frombuffer(b["states"], dtype="<u8").reshape(-1, b["lanes"]), np.array(b["places"], dtype=np.int64),
                    b["checksum"]), table)
                ends = np.array(b["ends"], dtype=np.int64)
                starts = b["start"] + np.append(0, ends[:-1])
                found = pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * len(ends), pa.int64()), pa.array(b["doc_ids"], pa.int64()), pa.array(starts),
                     id_arrays(ids, ends)], names=["part", "doc_id", "start", "token_ids"])
                for at in range(0, len(ends), 1000):
                    yield found.slice(at, 1000)

    documents = blocks.mapInArrow(decode, "part long, doc_id long, start long, token_ids binary")
    # one row for each task that wrote
    before = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "token_ids")
