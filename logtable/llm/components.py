"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for each node of ``edges`` (a, b) that isn't itself the smallest.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger, then to its smaller neighbours. Components
    turn into stars in a number of rounds that grows with the logarithm of the
    graph. Returns (node, component).
    """
    def smallest(ends: DataFrame) -> DataFrame:
        return ends.groupBy("a").agg(F.min("b").alias("low"))

    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = (both.join(smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", F.col("low").alias("b"))).filter("a <> b").distinct(), "edges")
