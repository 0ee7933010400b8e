"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.output import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Links are turned towards small nodes in two alternating steps: every node
    hands its larger neighbours to the smallest one it knows, then its smaller
    ones. After a number of rounds that grows with the logarithm of the graph,
    each component is a star around its smallest node. A node with many links
    is reduced by partial minimums, never gathered in one place. Links to
    itself and repeated links don't matter; NULL nodes are left out.
    """
    both = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a is not null and b is not null")
    edges = write_once(both.where("high > low").distinct(), "links")
    before = None
    while True:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
        edges = write_once(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
