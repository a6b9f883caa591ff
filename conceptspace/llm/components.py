"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and itself.

    ``large`` moves the larger neighbours, else the smaller ones and the node itself. The smallest
    neighbour comes from a partial aggregate and a join, which split a node with very many neighbours.
    """
    if large:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(low, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            low.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another one; root is the smallest node reachable.

    ``edges`` has two integer columns a and b. Alternating large and small stars
    halve the distance to the root each time; every round is checkpointed.
    """
    now = edges.where("a != b").distinct().checkpoint()
    signature = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if signature == tuple(found) or not found[0]:
            break
        signature = tuple(found)
        now = _star(_star(now, large=True), large=False).checkpoint()
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
