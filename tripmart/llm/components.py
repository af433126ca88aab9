"""Connected components of a graph of links, as rounds of joins over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (columns a, b).

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger and then the smaller ones, until every component is one star. The
    number of rounds grows with the logarithm of the longest path. Minima are
    formed before each join, so that a node with very many links is split over tasks.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links")
    while True:
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.where("component > node").join(lowest, "node")
                  .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        parents = larger.groupBy("node").agg(F.min("component").alias("low"))
        moved = larger.join(parents, "node").where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        stars = stored(parents.select("node", F.col("low").alias("component")).union(moved).distinct(), "links")
        roles = (stars.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
                 .union(stars.select("component", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
        if roles.where("hangs > 1 OR hangs + holds > 1").isEmpty():
            centres = stars.select(F.col("component").alias("node"), "component").distinct()
            return stars.union(centres)
