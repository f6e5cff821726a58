"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import use_checkpoints


def _to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to its smallest neighbour: the larger ones, or the smaller ones and the node itself."""
    if keep_smaller:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
        least = near.groupBy("node").agg(F.min("next").alias("least"))
        moved = near.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).filter("a <> b").distinct()
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("next")).unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("next")))
    least = near.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    return (near.join(least, "node").filter("next > node")
            .select(F.col("next").alias("a"), F.col("least").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge, where component is the smallest node that it reaches.

    ``edges`` has the columns ``a`` and ``b``.  Rounds of star contraction
    (large stars, then small stars) halve the distances, so that even a long
    chain takes few rounds; every round is a pair of grouped minima and is
    checkpointed.  No node's neighbours are ever gathered in one place.
    """
    edges = use_checkpoints(edges.select("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        edges = use_checkpoints(_to_smallest(_to_smallest(edges, False), True))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
