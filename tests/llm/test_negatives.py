"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwright.llm.negatives import SplitTree, hard_negatives

SCHEMA = "id long, label int, vector array<float>, piece string, leaf int"


def vectors(seed: int, clusters: int, rows: int, spread: float):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(clusters, 8))
    found = centres[draw.integers(0, clusters, rows)] + spread * draw.normal(size=(rows, 8))
    found[rows // 2:rows // 2 + rows // 3] = found[0]  # a third of all rows are alike
    return [(n, int(label), [float(x) for x in v]) for n, (label, v) in enumerate(zip(draw.integers(0, 3, rows), found.astype(np.float32)))]


def plain(rows, positives=5, negatives=5):
    usable = [(n, label, np.floor(256 * np.array(v, dtype=np.float64))) for n, label, v in rows
              if n is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels, matrix = (np.array(x) for x in zip(*usable))
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = matrix @ matrix[anchor]
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != ids[anchor]]
        for near in order[labels[order] == labels[anchor]][:positives]:
            top = scores[near]
            hard = order[(labels[order] != labels[anchor]) & (80 * top <= 100 * scores[order]) & (scores[order] <= top)]
            yield from ((ids[anchor], ids[near], rank, ids[x], int(top), int(scores[x])) for rank, x in enumerate(hard[:negatives], 1))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_those_of_a_full_comparison(spark, spread):
    # rows that take no part, made up for the test
    odd = [(None, 1, [1.0] * 8), (1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [1.0] * 7 + [None]),
           (1030, 2, [float("nan")] * 8), (1040, 2, [float("inf")] * 8)]
    rows = vectors(4, 12, 900, spread) + odd
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives(frame, F.col("id") % 10 == 0, sample_rows=300, piece_rows=40).collect()
    assert Counter(tuple(r) for r in found) == Counter(plain(rows))


def test_subtrees_out_of_reach_are_left_out_but_never_one_with_a_match():
    rows = np.floor(256 * np.array([v for _, _, v in vectors(7, 20, 2000, 0.03)]))
    tree = SplitTree(rows[::4], float((rows * rows).sum(axis=1).max()), leaf_rows=20)
    leaf, seen = tree.place(rows)
    for node, point, child, near, far in seen:
        at = tree.nodes[node]
        at.near[point, child], at.far[point, child] = min(near, at.near[point, child]), max(far, at.far[point, child])
    anchors = rows[:50]
    scores = anchors @ rows.T
    most = np.partition(scores, -5, axis=1)[:, -5]
    visited = {(anchor, at) for at, members in tree.visits(anchors, 0.9 * most, most) for anchor in members.tolist()}
    needed = {(a, leaf[b]) for a, b in zip(*np.nonzero((scores >= 0.9 * most[:, None]) & (scores <= most[:, None])))}
    assert needed <= visited and len(visited) < 0.5 * len(anchors) * tree.leaves


def test_few_or_no_vectors(spark):
    for rows in ([], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 1, [0.5]), (2, 2, [0.45]), (3, 2, [])]):
        found = hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), F.col("id") == 0).collect()
        assert [(r.positive_id, r.negative_id) for r in found] == ([(1, 2)] if len(rows) > 2 else [])
