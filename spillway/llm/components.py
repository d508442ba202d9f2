"""Connected components of a graph whose links stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import settled


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node around it: the larger ones only, or all below it and itself."""
    if both_ways:
        around = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    tied = around.join(least, "a").where(F.col("b") > F.col("a") if both_ways else F.lit(True)).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        tied = tied.unionAll(least.select("a", F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def shortened(links: DataFrame) -> DataFrame:
    """Links (a, b), b the smaller, that connect the same nodes by shorter ways; a star becomes one around its smallest node."""
    return _to_smallest(_to_smallest(links, True), False)


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) the smallest node it is connected with: (node, root), roots left out.

    Repeated large-star and small-star steps; their number grows with the
    logarithm of the longest chain. Each result is written to the shared folder.
    """
    while True:
        links = settled(shortened(links), "links")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(links.select("b", F.lit(0)))
        seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
        # done when each node has one link up, or only links from below
        if seen.where("up > 1 or (up = 1 and least = 0)").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
