"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each linked node; root is the smallest node it reaches.

    ``links`` has the long columns a and b. Each round hangs the larger
    neighbours of every node, then its smaller ones, on the smallest of them,
    until nothing moves; the number of rounds grows with the logarithm of the
    longest path. Rounds are written to the shared folder.
    """
    both = lambda e: e.union(e.select("b", "a"))
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    state = None
    while True:
        near = both(edges)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a")
        edges = stage(down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(down.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
