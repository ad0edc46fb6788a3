"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs all neighbours of a node on its smallest one, first those
    above the node, then those below, until every tree is a star.  Each round's
    links are checkpointed, which keeps the plan short and survives lost executors.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if after == before or after[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = after
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(smallest, "a")
        below = below.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpoint(below.union(smallest.select("a", "low")).distinct())
