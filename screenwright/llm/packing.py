"""Packing documents into fixed-length training sequences.

Documents become token pieces no longer than a sequence. The pieces are then packed by best fit in
several levels: every task packs the rows it reads, and what its emptiest sequences hold goes on,
each as one item, to a next round over fewer tasks, until one task is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.llm.tables import texts_of, written
from screenwright.llm.tokenizing import TokenIds

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"
_TEXTS_AT_ONCE = 1000
_TASK_BITS = 36  # sequence number inside a task; the task's number stands above these bits


def token_pieces(docs: DataFrame, token_ids: TokenIds, capacity: int = 1024, end_id: int = 2
                 ) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes the remainder, so all others are full
    sequences. ``start`` counts the document's ids before the piece; ``token_ids`` holds them as
    little-endian unsigned 32-bit numbers. A NULL or empty text is a piece with ``end_id`` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids.encoder()
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part, out = batch.slice(first, _TEXTS_AT_ONCE), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.concatenate([encode(text), end]).astype("<u4", copy=False)
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    out += [(doc_id, n, a, b - a, ids[a:b].tobytes())
                            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "token_ids"])

    return texts_of(docs).mapInArrow(cut, PIECES)


class BestFit:
    """Open sequences of one task, found by the room they have left.

    Bit ``r`` of ``rooms`` is set while some sequence has room for exactly ``r`` more ids, so the
    fullest sequence that still takes an item is the lowest set bit from the item's size up.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """The item's sequence and its offset there."""
        if size > self.capacity:
            raise ValueError(f"an item of {size} doesn't fit into {self.capacity}")
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, sequence = self.capacity, self.opened
            self.opened += 1
        left = room - size
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
        return sequence, self.capacity - room


def _pack_rows(capacity: int, length_col: str, rows_at_once: int, bytes_at_once: int):
    """Best fit over the rows of one task, longest first within blocks of ``rows_at_once`` rows or
    ``bytes_at_once`` bytes; sequences stay open from one block to the next."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(capacity), TaskContext.get().partitionId() << _TASK_BITS

        def place(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(held).combine_chunks()
            sizes = block[length_col].fill_null(0).to_numpy()
            spots = np.empty((len(sizes), 2), dtype=np.int64)
            for row in np.argsort(-sizes, kind="stable").tolist():
                spots[row] = fit.place(int(sizes[row]))
            return (block.append_column("sequence_id", pa.array(spots[:, 0] + first))
                    .append_column("offset", pa.array(spots[:, 1])).to_batches(10_000))

        held, rows, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= rows_at_once or size >= bytes_at_once:
                yield from place(held)
                held, rows, size = [], 0, 0
        if rows:
            yield from place(held)

    return pack


def pack(items: DataFrame, capacity: int = 1024, length_col: str = "length", fan_in: int = 16,
         carried: int = 1024, rows_at_once: int = 200_000, bytes_at_once: int = 16 << 20) -> DataFrame:
    """``items`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Items of a sequence follow each other without gaps from offset 0 and never pass ``capacity``.
    After best fit no two sequences of a task fit together, so joining tasks saves about one
    sequence for each: a round therefore passes on only the ``carried`` emptiest sequences of a
    task, which bounds what ``fan_in`` tasks send to one. The others stay as they are. A NULL
    length counts as 0; a longer item than ``capacity`` is an error.
    """
    placed = written(items.mapInArrow(
        _pack_rows(capacity, length_col, rows_at_once, bytes_at_once),
        ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema),
                   "sequence_id long, offset long"])), "packed")

    def emptiest(sequences: DataFrame) -> DataFrame:
        order = Window.partitionBy("task").orderBy("length", "sequence_id")
        return sequences.withColumn("n", F.row_number().over(order)).where(F.col("n") <= carried).drop("n")

    open_ = written(emptiest(
        placed.groupBy("sequence_id").agg(F.sum(F.coalesce(length_col, F.lit(0))).alias("length"))
        .where(F.col("length") < capacity)
        .withColumn("task", F.shiftright("sequence_id", _TASK_BITS))), "pack-open")
    moved = None
    while (open_.agg(F.count_distinct("task")).first()[0] or 0) > 1:
        merged = written(open_.withColumn("task", F.floor(F.col("task") / fan_in)).groupBy("task")
                         .applyInArrow(_merge(capacity), "sequence_id long, length long, task long,"
                                                         " into long, shift long"), "pack-merged")
        step = merged.where("sequence_id != into").select("sequence_id", "into", "shift")
        moved = step if moved is None else _follow(moved, step)
        open_ = written(emptiest(merged.groupBy("task", F.col("into").alias("sequence_id"))
                                 .agg(F.sum("length").alias("length"))), "pack-open")
    if moved is None:
        return placed
    # about one row for each task that packed, so Spark sees a small file and broadcasts it
    moved = written(moved.withColumnRenamed("sequence_id", "moved_id"), "pack-moved")
    return (placed.join(moved, placed.sequence_id == moved.moved_id, "left")
            .withColumn("sequence_id", F.coalesce("into", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .drop("moved_id", "into", "shift"))


def _follow(moved: DataFrame, step: DataFrame) -> DataFrame:
    """Moves so far, carried on by those of the next round."""
    after = step.select(F.col("sequence_id").alias("into"), F.col("into").alias("last"),
                        F.col("shift").alias("more"))
    earlier = moved.join(after, "into", "left").select(
        "sequence_id", F.coalesce("last", "into").alias("into"),
        (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
    return earlier.unionByName(step)


def _merge(capacity: int):
    """Packs the open sequences of several tasks as items; the first in each keeps its number."""
    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        fit, names = BestFit(capacity), {}
        into, shift = [], []
        for name, size in zip(table["sequence_id"].to_pylist(), table["length"].to_pylist()):
            sequence, offset = fit.place(size)
            into.append(names.setdefault(sequence, name))
            shift.append(offset)
        return (table.select(["sequence_id", "length", "task"])
                .append_column("into", pa.array(into, pa.int64()))
                .append_column("shift", pa.array(shift, pa.int64())))

    return merge
