"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node it is connected to: node, component.

    Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour.  The
    rounds grow with the logarithm of the longest path.
    """
    current = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while (now := current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        current = stored(small.union(lowest.select("a", "least")).distinct(), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
