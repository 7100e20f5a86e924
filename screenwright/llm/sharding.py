"""Cutting a corpus into shards of nearly equal size without separating equal texts.

Groups of equal texts stand in the order of their hash. A shard is a stretch of that order, and the
shards are cut so that the largest is as small as the groups allow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.llm.tables import texts_of, written

_KEY_BITS = 63
_FIRST_BITS = 14   # the order is first seen as so many cells of groups, as a power of two
_MORE_BITS = 8     # by which cells that hold a possible cut are divided


@dataclass
class Cells:
    """Stretches of the order: the last key of each, its bytes and its number of groups."""

    last: np.ndarray
    size: np.ndarray
    groups: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.size)


def _fill(cells: Cells, ends: np.ndarray, shards: int, capacity: int, inside: bool) -> list[int] | None:
    """Ends of the shards when each takes as much as ``capacity`` allows, or None if not all fits.

    Cuts fall between cells or, with ``inside``, anywhere in a cell of several groups, which is
    more than the groups may allow.
    """
    at, cuts = 0, []
    for _ in range(shards):
        cell = int(np.searchsorted(ends, at + capacity, side="right"))
        if cell == len(ends):
            return cuts + [int(ends[-1])] * (shards - len(cuts))
        reached = int(ends[cell - 1]) if cell else 0
        if inside and cells.groups[cell] > 1:
            reached = at + capacity
        at = max(at, reached)
        cuts.append(at)
    return None


def _least_capacity(cells: Cells, ends: np.ndarray, shards: int, largest: int, inside: bool) -> int:
    """The least capacity, from that of the ``largest`` group up, with which all is placed."""
    low, high = max(largest, -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(cells, ends, shards, middle, inside) is None:
            low = middle + 1
        else:
            high = middle
    return low


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The last key of each shard but the final one, for ``groups`` of ``key`` and ``size``.

    The least capacity is found by bisection, each time filling shards greedily. That needs the
    exact groups only near possible cuts. So the driver sees sums over cells of the order, and
    divides just those cells in which a cut may fall, until no cell of several groups is left
    there. Cuts are then placed as evenly as that capacity allows.
    """
    def load(bits: int, within: list[tuple[int, int]] | None) -> Cells:
        rows = groups
        if within is not None:
            near = F.lit(False)
            for first, last in within:
                near = near | F.col("key").between(first, last)
            rows = rows.where(near)
        found = (rows.groupBy(F.shiftright("key", _KEY_BITS - bits).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("groups")).orderBy("cell").toPandas())
        last = ((found["cell"].to_numpy(np.int64) + 1).astype(object) * (1 << (_KEY_BITS - bits)) - 1)
        return Cells(last.astype(np.int64), found["size"].to_numpy(np.int64), found["groups"].to_numpy(np.int64))

    bits = _FIRST_BITS
    cells = load(bits, None)
    if not len(cells.last):
        return []
    largest = groups.agg(F.max("size")).first()[0]
    while True:
        ends = cells.ends
        low, high = (_least_capacity(cells, ends, shards, largest, inside) for inside in (True, False))
        earliest, latest = np.zeros(shards, dtype=np.int64), _fill(cells, ends, shards, high, True)
        at = 0
        for n in range(shards):  # as `low` may not do with whole cells, shards may fall short of the end
            cell = int(np.searchsorted(ends, at + low, side="right"))
            at = earliest[n] = max(at, int(ends[cell - 1]) if cell else 0)
        begins = ends - cells.size
        open_ = np.zeros(len(ends), dtype=bool)
        for first, last in zip(earliest, latest):
            open_ |= (ends > first) & (begins < max(last, first + 1))
        if low == high or not (open_ & (cells.groups > 1)).any() or bits == _KEY_BITS:
            break
        previous = np.concatenate([[-1], cells.last[:-1]])
        # neighbouring cells are read as one range, so there are no more ranges than shards
        starts = np.flatnonzero(open_ & ~np.concatenate([[False], open_[:-1]]))
        stops = np.flatnonzero(open_ & ~np.concatenate([open_[1:], [False]]))
        bits = min(_KEY_BITS, bits + _MORE_BITS)
        finer = load(bits, [(int(previous[a]) + 1, int(cells.last[b])) for a, b in zip(starts, stops)])
        last = np.concatenate([cells.last[~open_], finer.last])
        order = np.argsort(last)
        cells = Cells(last[order], np.concatenate([cells.size[~open_], finer.size])[order],
                      np.concatenate([cells.groups[~open_], finer.groups])[order])
    return [int(cells.last[n - 1]) if n else -1 for n in _even_cuts(ends, shards, high)]


def _even_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Number of cells before each cut: as near to an even division of what is left as shards of
    at most ``capacity`` allow."""
    total = int(ends[-1])
    bounds = np.concatenate([[0], ends])
    needed, at = [], total
    for _ in range(shards - 1):  # from the end: how far the shards before must reach at least
        at = int(bounds[np.searchsorted(bounds, at - capacity, side="left")])
        needed.append(at)
    cuts, at = [], 0
    for left, least in zip(range(shards, 1, -1), reversed(needed)):
        wanted = at + (total - at) / left
        n = int(np.searchsorted(bounds, wanted))
        if n and wanted - bounds[n - 1] < bounds[min(n, len(ends))] - wanted:
            n -= 1
        n = min(n, int(np.searchsorted(bounds, at + capacity, side="right")) - 1)
        n = max(n, int(np.searchsorted(bounds, least)))
        cuts.append(n)
        at = int(bounds[n])
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, slot_rows: int = 100_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` of every document.

    A document's size is its text's UTF-8 bytes and ``overhead``; a NULL text has no bytes. Equal
    texts share a shard, the largest shard is as small as that allows, and slots number a shard's
    documents from 0 without gaps. A group of copies larger than an even share fills a shard alone
    or nearly so. With fewer groups than ``shards`` some shards stay empty.
    """
    texts = texts_of(docs)
    sized = texts.select("doc_id", (F.octet_length("text") + F.lit(overhead)).cast("long").alias("size"),
                         F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                         F.shiftrightunsigned(F.xxhash64("text"), 64 - _KEY_BITS).alias("key"))
    rows = written(sized, "shard-rows")
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("docs")),
                     "shard-groups")
    shard = F.lit(0)
    for cut in find_cuts(groups, shards):
        shard = shard + (F.col("key") > cut).cast("int")
    parts = 1 + (groups.agg(F.sum("docs")).first()[0] or 0) // slot_rows
    # slots are numbered in parts of a shard, which a large group of copies fills evenly, too
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "key"))
    return placed.withColumn("number", number).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
