"""Connected components of a graph given as edges, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for edges (a, b) of numbers; smallest nodes have no row.

    Each round hangs every node's larger, then smaller neighbours onto its smallest
    one, until only stars are left. Rounds grow with the logarithm of the graph's
    size, and each is written to the workspace, where the result lies too.
    """
    edges = work.stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(smallest, "a")
        moved = hung.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = work.stored(moved.union(smallest.select("a", "m")).distinct(), "edges")
