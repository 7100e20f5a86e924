"""Hard negatives: rows of other labels that come close to, but not above, an anchor's positives.

Vectors are searched through a tree of split points. Rows belong to the nearest split point of each
node, and every split point knows how near and how far the rows of each sibling subtree lie. A
search for scores between two limits looks for rows in a ring around the anchor; subtrees whose
distances from some split point can't meet the ring are left out. What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.llm.tables import written

FAN_OUT = 8
PIECE_ROWS = 8192
_SLACK = 1e-6  # relative; distances are rounded, so rings are a little wider than needed
_VECTOR = "id long, label long, vector array<double>"


@dataclass
class Node:
    """An inner node: its split points, the child under each (a node or a leaf's number), and
    ``near[i, j]`` and ``far[i, j]``, the distances from split point ``i`` to the rows under ``j``."""

    points: np.ndarray
    children: list[Node | int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)
    number: int = 0

    def __post_init__(self):
        self.near = np.full((len(self.points),) * 2, np.inf)
        self.far = np.full((len(self.points),) * 2, -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _spread_points(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct rows far from each other, of a few candidates."""
    candidates = rows[:: max(1, len(rows) // (3 * count))]
    chosen, gap = [0], distances(candidates, candidates[:1])[:, 0]
    apart = _SLACK * (1 + np.abs(candidates).max())  # equal rows may come out a little apart
    while len(chosen) < count and gap.max() > apart:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(candidates, candidates[chosen[-1:]])[:, 0])
    return candidates[chosen]


class SplitTree:
    """A multiway tree over a sample of vectors.

    Vectors get one more coordinate that brings all rows to the same ``length`` from the origin,
    and 0 for anchors. A row's distance from an anchor then depends on their inner product alone,
    so limits on the score are a ring around the anchor.
    """

    def __init__(self, sample: np.ndarray, square_length: float, leaf_rows: int, fan_out: int = FAN_OUT):
        self.square_length = square_length
        self.nodes: list[Node] = []
        self.leaves = 0
        self.top = self._split(self.lifted(sample), leaf_rows, fan_out)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.square_length - (vectors * vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _split(self, rows: np.ndarray, leaf_rows: int, fan_out: int) -> Node | int:
        points = _spread_points(rows, fan_out) if len(rows) > leaf_rows else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(points, [], number=len(self.nodes))
        self.nodes.append(node)
        nearest = distances(rows, points).argmin(axis=1)
        node.children = [self._split(rows[nearest == n], leaf_rows, fan_out) for n in range(len(points))]
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of each vector, and the distances seen on the way: node, split point, sibling,
        nearest, farthest."""
        rows, leaf, seen = self.lifted(vectors), np.zeros(len(vectors), dtype=np.int64), []

        def descend(at: Node | int, members: np.ndarray) -> None:
            if isinstance(at, int):
                leaf[members] = at
                return
            apart = distances(rows[members], at.points)
            nearest = apart.argmin(axis=1)
            for n, child in enumerate(at.children):
                own = nearest == n
                if own.any():
                    seen.extend(zip([at.number] * len(at.points), range(len(at.points)), [n] * len(at.points),
                                    apart[own].min(axis=0).tolist(), apart[own].max(axis=0).tolist()))
                    descend(child, members[own])

        descend(self.top, np.arange(len(vectors)))
        return leaf, seen

    def visits(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the anchors for which it may hold scores from ``least`` to ``most``."""
        squares = (anchors * anchors).sum(axis=1) + self.square_length
        slack = _SLACK * (1 + np.sqrt(squares))
        inner = np.sqrt(np.maximum(squares - 2 * most, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2 * least, 0)) + slack
        rows = np.column_stack([anchors, np.zeros(len(anchors))])

        def descend(at: Node | int, members: np.ndarray):
            if isinstance(at, int):
                yield at, members
                return
            apart = distances(rows[members], at.points)
            nearest = np.maximum(apart - outer[members, None], inner[members, None] - apart)
            farthest = apart + outer[members, None]
            for n, child in enumerate(at.children):
                meets = ((at.far[:, n] + slack[members, None] >= nearest) & (at.near[:, n] <= farthest)).all(axis=1)
                if meets.any():
                    yield from descend(child, members[meets])

        yield from descend(self.top, np.flatnonzero(least <= most))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows with an id, a label and finite components.

    A component ``x`` becomes ``floor(scale * x)``, so inner products are whole numbers, exact up
    to 2^53. Shorter vectors are filled up with zeros.
    """
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(
        F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)))
    whole = usable.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.transform(
        "vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    return whole.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width) if width
                            else F.col("vector"))


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best of ``rows`` for each of ``keys``: higher scores first, then smaller ids.
    Spark keeps only so many of each task before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _ranked(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best entries of each owner."""
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, np.int64)
    rank = np.arange(len(owner)) - np.repeat(begins, np.diff(np.append(begins, len(owner))))
    return order[rank < count]


@dataclass
class Index:
    """What tasks need to know of the vectors: the tree, a sample of rows, and each leaf's pieces,
    ``pieces`` of them from number ``first_piece`` on. Its size depends on the sample only."""

    tree: SplitTree
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    first_piece: np.ndarray
    pieces: np.ndarray

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def limit(self, anchors: np.ndarray, allowed: np.ndarray, most: np.ndarray, count: int) -> np.ndarray:
        """The score of each anchor's ``count``-th best allowed sample row up to ``most``: since
        these are rows themselves, no row below it can be among the best ``count``."""
        if len(self.ids) < count:
            return np.full(len(anchors), -np.inf)
        scores = np.where(allowed, anchors @ self.vectors.T, -np.inf)
        scores[scores > most[:, None]] = -np.inf
        return np.partition(scores, -count, axis=1)[:, -count]


def build_index(vectors: DataFrame, sample_rows: int, piece_rows: int = PIECE_ROWS) -> tuple[Index, DataFrame]:
    """An index over all of ``vectors``, its tree fitted to ``sample_rows`` of them, and the vectors
    with the ``piece`` they lie in. A piece has some ``piece_rows`` rows of one leaf, so a leaf with
    very many is no large group."""
    vectors = written(vectors, "vectors")
    total, square, width = vectors.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.max(F.size("vector"))).first()
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    width = max(1, width or 0)
    sample = _matrix(rows["vector"].combine_chunks(), width) if len(rows) else np.zeros((0, width))
    tree = SplitTree(sample, square or 0.0, max(1, int(len(rows) * min(1.0, piece_rows / max(1, total)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, seen = tree.place(_matrix(batch["vector"], width))
            # the batch's first row carries the distances
            noted = [[dict(zip(("node", "point", "child", "near", "far"), s)) for s in seen]] + [None] * (len(leaf) - 1)
            yield batch.append_column("leaf", pa.array(leaf)).append_column("seen", pa.array(noted[:len(leaf)], _SEEN))

    placed = written(vectors.mapInArrow(place, f"{_VECTOR}, leaf long, seen array<struct<node:long,point:long,"
                                               "child:long,near:double,far:double>>"), "vector-leaves")
    for node, point, child, near, far in placed.select(F.explode("seen").alias("s")).groupBy(
            "s.node", "s.point", "s.child").agg(F.min("s.near"), F.max("s.far")).collect():
        tree.nodes[node].near[point, child], tree.nodes[node].far[point, child] = near, far
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    pieces = -(-sizes // piece_rows)
    index = Index(tree, rows["id"].to_numpy(), rows["label"].to_numpy(), sample, np.cumsum(pieces) - pieces, pieces)
    first, count = (F.element_at(F.array(*[F.lit(int(x)) for x in numbers]), F.col("leaf").cast("int") + 1)
                    for numbers in (index.first_piece, np.maximum(pieces, 1)))
    return index, placed.select("id", "label", "vector", (first + F.pmod(F.xxhash64("id"), count)).alias("piece"))


def search(index: Index, rows: DataFrame, anchors: DataFrame, count: int, same_label: bool, least_percent: int = 80
           ) -> DataFrame:
    """The ``count`` best rows for each window of each anchor: ``anchor``, ``window``, ``id``,
    ``score``, ``place`` (from 1).

    ``anchors`` has ``id``, ``label``, ``vector`` and ``tops``. With ``same_label``, there is
    one window without limits. Otherwise each of ``tops`` is the upper end of a window that
    begins at ``least_percent`` of it.
    """
    width = index.width

    def windows(tops: list[list[float]]) -> np.ndarray:
        """Upper ends, one column each; minus infinity where an anchor has fewer."""
        if same_label:
            return np.full((len(tops), 1), np.inf)
        out = np.full((len(tops), max([1, *map(len, tops)])), -np.inf)
        for row, own in zip(out, tops):
            row[:len(own)] = own
        return out

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                vectors, tops = _matrix(batch["vector"], width), windows(batch["tops"].to_pylist())
                ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
                allowed = (labels[:, None] == index.labels) == same_label
                allowed &= ids[:, None] != index.ids
                least = np.column_stack([index.limit(vectors, allowed, top, count) for top in tops.T])
                if not same_label:
                    least = np.maximum(least, least_percent / 100 * tops - 1e-6 * np.abs(tops))
                    least[(tops < 0) | np.isinf(tops)] = np.inf  # nothing lies between 80 % of it and itself
                low, high = least.min(axis=1), tops.max(axis=1)
                for leaf, members in index.tree.visits(vectors, low, np.minimum(high, 1e300)):
                    part = batch.take(pa.array(members)).append_column("low", pa.array(low[members]))
                    for piece in range(index.first_piece[leaf], index.first_piece[leaf] + index.pieces[leaf]):
                        yield part.append_column("piece", pa.array(np.full(len(members), piece)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by piece, first its vectors, then the anchors that visit it."""
        held, piece, vectors, ids, labels = [], None, None, None, None
        for batch in batches:
            numbers, anchor = batch["piece"].to_numpy(), batch["low"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (anchor[1:] != anchor[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(numbers)]):
                part = batch.slice(a, b - a)
                if not anchor[a]:
                    if numbers[a] != piece:
                        held, piece = [], numbers[a]
                    held.append(part)
                    vectors = None
                    continue
                if numbers[a] != piece:
                    continue
                if vectors is None:
                    own = pa.Table.from_batches(held).combine_chunks()
                    vectors = _matrix(own["vector"].combine_chunks(), width)
                    ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
                for at in range(0, b - a, 200):
                    yield found(part.slice(at, 200), vectors, ids, labels)

    def found(anchors: pa.RecordBatch, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        own, tops = anchors["id"].to_numpy(), windows(anchors["tops"].to_pylist())
        scores = _matrix(anchors["vector"], width) @ vectors.T
        near = (scores >= anchors["low"].to_numpy()[:, None]) & (scores <= tops.max(axis=1)[:, None])
        near &= (anchors["label"].to_numpy()[:, None] == labels) == same_label
        row, column = np.nonzero(near & (own[:, None] != ids))
        score, out = scores[row, column], []
        for n, top in enumerate(tops.T):
            fits = np.arange(len(row)) if same_label else np.flatnonzero(
                (score <= top[row]) & (100 * score >= least_percent * top[row]))
            best = fits[_ranked(row[fits], score[fits], ids[column[fits]], count)]
            out.append((own[row[best]], np.full(len(best), n), ids[column[best]], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                          names=["anchor", "window", "id", "score"])

    going = anchors.select("id", "label", "vector", "tops").mapInArrow(
        visit, f"{_VECTOR}, tops array<double>, low double, piece long")
    both = rows.withColumns({"tops": F.lit(None).cast("array<double>"), "low": F.lit(None).cast("double")})
    near = both.unionByName(going).repartition("piece").sortWithinPartitions("piece", F.col("low").isNotNull()).select(
        "id", "label", "vector", "tops", "low", "piece").mapInArrow(compare, "anchor long, window long, id long, score double")
    return _first(near, ["anchor", "window"], count)


_SEEN = pa.list_(pa.struct([("node", pa.int64()), ("point", pa.int64()), ("child", pa.int64()), ("near", pa.float64()),
                            ("far", pa.float64())]))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 256.0, sample_rows: int = 10_000, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchors`` selects the anchors among them by
    ``id`` and ``label``. Scores are inner products (see :func:`usable_vectors`, which also says
    which rows take part); higher ones come first, ties by smaller id. An anchor's positives are
    its first ``positives`` other rows of the same label. Negatives have another label and score
    from ``least_percent`` percent of the positive's score up to that score; the first
    ``negatives`` are returned, numbered by ``rank`` from 1. So a positive with a score below 0 has
    none. All is exact: the tree is fitted to ``sample_rows`` rows, but every row is searched.

    Of anchors with the same id, the one with the greatest label and vector counts. Rows with an
    anchor's id are never its positives or negatives; other repeated ids are rows of their own.
    """
    index, laid_out = build_index(usable_vectors(rows, scale), sample_rows, piece_rows)
    chosen = written(laid_out.where(anchors).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("v"))
                     .select("id", "v.*"), "anchors")
    near = written(search(index, laid_out, chosen.withColumn("tops", F.array().cast("array<double>")), positives, True), "positives")
    tops = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("own"))
    asked = chosen.join(tops, F.col("id") == F.col("anchor")).select("id", "label", "vector", F.col("own.score").alias("tops"))
    return (search(index, laid_out, written(asked, "negative-windows"), negatives, False, least_percent)
            .withColumn("positive_place", F.col("window") + 1)
            .join(near.select("anchor", F.col("place").alias("positive_place"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor", "positive_place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"),
                    F.col("id").alias("negative_id"), F.col("positive_score").cast("long").alias("positive_score"),
                    F.col("score").cast("long").alias("negative_score")))
