"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``.

    Each round first hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour. That keeps the components, never adds links, and ends in one star
    for each. Every round is written down, so that a lost executor costs one round.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a > b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(small, "a")
        after = hung.select("a", F.col("root").alias("b")).union(hung.select(F.col("b").alias("a"), F.col("root").alias("b")))
        after = stored(after.where("a > b").distinct(), "links")
        # Done when each node hangs on one root and no root hangs on another.
        roots = after.select(F.col("b").alias("a")).distinct()
        hanging = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if hanging.join(roots, "a", "left_semi").isEmpty() and hanging.where("n > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select(F.col("a").alias("node"), F.col("a").alias("component"))
            )
        edges = after
