"""Removing lines that many documents share.

The lines seen so far are kept as runs of hashes, sorted and written to shared storage, in levels:
each batch of documents adds a run, and the runs of a full level are merged into one of the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from screenwright.llm.tables import texts_of, written

WHITE = b" \t\n\x0b\x0c\r"
SHORTEST = 20


def line_hash(line: bytes, shortest: int = SHORTEST) -> bytes | None:
    """128-bit hash of a line without white space at its ends and with A-Z lower-cased; None when
    fewer than ``shortest`` characters are left."""
    key = line.strip(WHITE).lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return xxh3_128_digest(key)


class LineRuns:
    """The lines of all batches so far: ``line``, ``docs`` (documents of the batch that first had
    it) and ``last_id`` (the largest ``doc_id`` among those).

    Each line is in one run only, because a batch adds just the lines that no run has; its
    documents with lines already held are noted apart, in ``repeats``. Merging runs is therefore
    a plain union in sorted order.
    """

    def __init__(self, runs_per_level: int = 4):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def held(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Take in ``batch``: ``line`` and ``doc_id``, each pair once; no document may be spread
        over batches."""
        lines = batch.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id"))
        held = self.held()
        if held is None:
            self._add_run(written(lines.sortWithinPartitions("line"), "line-run"), 0)
            return
        merged = written(lines.join(held.select("line", F.lit(True).alias("held")), "line", "left")
                         .sortWithinPartitions("line"), "line-run")
        self.repeats.append(merged.where("held").drop("held"))
        self._add_run(merged.where("held IS NULL").drop("held"), 0)

    def _add_run(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, full).repartition("line").sortWithinPartitions("line")
            self._add_run(written(merged, "line-run"), level + 1)

    def shared(self, least_docs: int) -> DataFrame:
        """``line`` and ``last_id`` of every line found in at least ``least_docs`` documents."""
        held = self.held()
        if self.repeats:
            again = (reduce(DataFrame.unionByName, self.repeats).groupBy("line")
                     .agg(F.sum("docs").alias("more"), F.max("last_id").alias("later_id")))
            held = held.join(again, "line", "left").select(
                "line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"),
                F.greatest("last_id", "later_id").alias("last_id"))
        return held.where(F.col("docs") >= least_docs).select("line", "last_id")


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, shortest: int = SHORTEST, batches: int = 4
                      ) -> DataFrame:
    """Documents without the lines that at least ``least_docs`` documents share.

    A shared line stays only in the document with the largest ``doc_id``, there as often as it
    occurs. Lines end at ``\\n`` and are compared as :func:`line_hash` says; those with fewer than
    ``shortest`` characters always stay. Returns ``doc_id``, ``n_lines`` (before), ``n_dropped``
    and ``kept_text`` for each row; a NULL text is one empty line. Rows with equal ``doc_id``
    count as one document; rows without one keep all lines and aren't counted.
    """
    texts = texts_of(docs)

    def hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, lines = [], []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                found = {line_hash(line, shortest) for line in text.encode().split(b"\n")} - {None}
                ids += [doc_id] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())],
                                             names=["doc_id", "line"])

    lines = written(texts.where("doc_id IS NOT NULL").mapInArrow(hashes, "doc_id long, line binary")
                    .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "lines")
    runs = LineRuns()
    for n in range(batches):
        runs.add(lines.where(F.col("batch") == n).select("doc_id", "line").distinct())
    shared = written(runs.shared(least_docs), "shared-lines")
    dropped = (lines.join(shared, "line").where("doc_id < last_id")
               .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts, kept_texts = [], []
            for text, gone in zip(part["text"].to_pylist(), part["dropped"].to_pylist()):
                all_lines, kept = text.split("\n"), None
                if gone:
                    gone = set(gone)
                    kept = [x for x in all_lines if line_hash(x.encode(), shortest) not in gone]
                counts.append((len(all_lines), len(all_lines) - len(kept) if gone else 0))
                kept_texts.append("\n".join(kept) if gone else text)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([a for a, _ in counts], pa.int64()),
                 pa.array([b for _, b in counts], pa.int64()), pa.array(kept_texts, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    return texts.join(dropped, "doc_id", "left").select("doc_id", "text", "dropped").mapInArrow(
        keep, "doc_id long, n_lines long, n_dropped long, kept_text string")
