"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.llm.tables import written


def _nearest(links: DataFrame, node: str, other: str) -> DataFrame:
    """The least of each node and its neighbours. It is written, so the join that follows can
    split the rows of a node with very many links."""
    return written(links.groupBy(F.col(node).alias("node"))
                   .agg(F.least(F.min(other), F.first(node)).alias("least")), "nearest")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the least node of its component (``root``) for every node that has a link.

    Links are turned into stars around the least node they can see, alternately over all
    neighbours and over smaller ones, which needs a number of rounds that grows with the logarithm
    of the node count, also on long chains. The links never leave the cluster. Links from a node
    to itself or with a NULL end are ignored.
    """
    stars = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                    .distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return (stars.select("node", F.col("other").alias("root"))
                    .unionByName(stars.select(F.col("other").alias("node"),
                                              F.col("other").alias("root")).distinct()))
        state = now
        both = stars.unionByName(stars.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = written(both.join(_nearest(both, "node", "other"), "node")
                        .where("other > node").select(F.col("other").alias("node"),
                                                      F.col("least").alias("other"))
                        .distinct(), "large-stars")
        near = _nearest(large, "node", "other")
        stars = written(
            large.join(near, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(near.select("node", F.col("least").alias("other")))
            .where("node != other").distinct(), "small-stars")
