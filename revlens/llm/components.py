"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved


def _stars(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Hang neighbours of each node onto its smallest neighbour (or itself).

    ``larger_side`` moves the neighbours above the node, else those below it and the node itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_side else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    hung = both.join(lowest, "a")
    if larger_side:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(lowest.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has integer columns ``a`` and ``b``. Alternating star operations shorten all paths
    at once, so the number of passes grows with the logarithm of the longest path. Each pass
    aggregates per node before it joins and writes its edges, fewer than it read.
    """
    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        current = saved(_stars(_stars(current, True), False), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
