"""How filters of a corpus act together, in every order in which they could be applied.

Documents are counted once, by part of the corpus and by which filters they fail. All figures for
all orders follow from these counts, a small tensor with one axis for each filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
COPY = "E"
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text alone: too few words, too few different ones, too many
    capitals, and symbols of markup or code."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, filters: Mapping[str, Column]) -> DataFrame:
    """``part``, ``fails`` and the number of documents (``docs``), good ones and toxic ones.

    Bit ``n`` of ``fails`` is set for documents that fail filter ``n``; the bit after the last of
    ``filters`` marks copies, texts that a smaller ``doc_id`` has, too. A row without ``doc_id``
    comes after all others; rows with the same one or none aren't copies of each other. A NULL
    part is the empty string. Labels may repeat a document; it is good or toxic if any says so.

    Copies are never joined to each other. Rows are added up by text and ``doc_id`` first, then
    by text, so however many rows share a text, a task gets few of them.
    """
    bits = sum((F.coalesce(failed.cast("int"), F.lit(0)) * (1 << n) for n, failed in enumerate(filters.values())), F.lit(0))
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                               F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                   .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_hash"), bits.alias("fails")), "filter-rows")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = rows.where("doc_id IS NOT NULL").join(marks, "doc_id", "left").unionByName(
        rows.where("doc_id IS NULL"), allowMissingColumns=True)  # apart, so they don't meet in one task of the join
    text, figures = ["text_hash", "fails"], ["docs", "good", "toxic"]
    by_id = labelled.groupBy(*text, "part", "doc_id").agg(
        F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    by_part = by_id.groupBy(*text, "part").agg(
        *[F.sum(c).alias(c) for c in figures],
        F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", *figures)).alias("first"))
    # by text: the row or rows with the smallest doc_id are no copies, all others are
    by_text = by_part.groupBy(*text).agg(
        F.min(F.struct("first.without", "first.doc_id")).alias("least"),
        F.collect_list(F.struct("part", "first", *figures)).alias("parts")).select(
        "fails", "least", F.explode("parts").alias("p")).select("fails", "least", "p.*")
    leads = F.struct("first.without", "first.doc_id").eqNullSafe(F.col("least"))
    originals = [F.when(leads, F.col("first")[c]).otherwise(F.lit(0)) for c in figures]
    split = by_text.select("part", F.explode(F.array(
        F.struct("fails", *[x.alias(c) for x, c in zip(originals, figures)]),
        F.struct((F.col("fails") + (1 << len(filters))).alias("fails"),
                 *[(F.col(c) - x).alias(c) for x, c in zip(originals, figures)]))).alias("s")).select("part", "s.*")
    return split.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in figures])


def _selectors(orders: list[tuple[int, ...]], n: int) -> dict[str, np.ndarray]:
    """For each order and step, which side of every filter's axis counts: passing, failing or all."""
    at = np.array([[order.index(axis) for axis in range(n)] for order in orders])[:, None, :]
    step = np.arange(n)[None, :, None]
    now, earlier = at == step, at < step

    def choose(*rules) -> np.ndarray:
        sides = np.full((len(orders), n, n, 2), _ALL)
        for where, side in rules:
            sides[np.broadcast_to(where, sides.shape[:3])] = side
        return sides.reshape(-1, n, 2)

    return {"kept": choose((earlier | now, _PASS)), "removed": choose((earlier, _PASS), (now, _FAIL)),
            "failing": choose((now, _FAIL)), "unique_fails": choose((~now, _PASS), (now, _FAIL))}


def order_figures(counts: np.ndarray, orders: list[tuple[int, ...]]) -> dict[str, np.ndarray]:
    """Figures of one part for every order and step.

    ``counts`` has an axis for documents, good and toxic ones, then an axis of length 2 (pass,
    fail) for each filter. An order lists the filters' axes as they are applied.
    """
    n = counts.ndim - 1
    sides = _selectors(orders, n)

    def contract(tensor: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        operands = [x for axis in range(n) for x in (chosen[:, axis], [n, axis])]
        return np.einsum(tensor, list(range(n)), *operands, [n], optimize="greedy")

    docs, good, toxic = counts
    out = {name: contract(docs, sides[name]) for name in ("kept", "removed", "unique_fails")}
    out["redundant"] = contract(docs, sides["failing"]) - out["removed"]
    out["good_lost"], out["toxic_lost"] = contract(good, sides["removed"]), contract(toxic, sides["removed"])
    applied = np.array(orders).reshape(-1)
    out["shapley"] = np.bincount(applied, out["removed"], n).astype(np.int64)[applied]
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", filters: Mapping[str, Column] | None = None
                  ) -> DataFrame:
    """For every part of the corpus, order of the filters and step: what the step does.

    ``filters`` names failure conditions on the column ``text`` with one letter each (default:
    :func:`text_filters`); :data:`COPY`, for copies of a text, is added as the last. Columns:
    ``part``, ``filter_order`` (letters), ``step`` (from 1) and numbers of documents. ``kept`` pass
    all filters up to this step; ``removed`` fail here first; ``redundant`` fail here but were
    removed before; ``unique_fails`` fail this filter only; ``good_lost`` and ``toxic_lost`` are
    removed here and labelled so; ``shapley`` is what the step's filter removes in all orders
    together. A corpus without documents has no parts.
    """
    filters = text_filters(F.col("text")) if filters is None else dict(filters)
    names = [*filters, COPY]
    orders = list(permutations(range(len(names))))
    spelled = ["".join(names[axis] for axis in order) for order in orders for _ in order]
    steps = [step for _ in orders for step in range(1, len(names) + 1)]

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist()):
                counts = np.zeros((3, 1 << len(names)), dtype=np.int64)
                for c in cells:
                    counts[:, c["fails"]] = c["docs"], c["good"], c["toxic"]
                # the last axis changes fastest, so it belongs to the lowest bit
                tensor = counts.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
                found = order_figures(tensor, orders)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps), pa.string()), pa.array(spelled), pa.array(steps, pa.int32()),
                     *(pa.array(found[name], pa.int64()) for name in FIGURES)],
                    names=["part", "filter_order", "step", *FIGURES])

    cells = failure_counts(docs, labels, part, filters).groupBy("part").agg(
        F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(contract, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in FIGURES))
