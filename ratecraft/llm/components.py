"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has two long columns ``a`` and ``b``; loops and repeated edges
    are allowed. Returns ``node`` and ``component`` for every node that has an
    edge to another one.

    Each round links all larger neighbours of a node to its smallest
    neighbour, then all smaller neighbours likewise. The edge count never
    grows. A node's smallest neighbour is an aggregate that is stored and then
    joined, so the edges of a hub are spread over many tasks.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    seen = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest-neighbours")
        star = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = stored(star.where("a <> b").distinct(), "component-stars")
        lowest = stored(star.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(star.join(lowest, "a").select(F.inline(pairs)).where("a <> b").distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
