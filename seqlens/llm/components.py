"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.operators.ranking import pin


def star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie neighbours to the smallest node around ``a``: all larger ones, or (one way) all smaller ones."""
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    around = links.join(least, "a").withColumn("low", F.least("a", "low"))
    if both_ways:
        tied = around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = around.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that is not the smallest of its own component.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component``; nodes left
    out are their own component.  Each round rewrites the link table in the
    shared checkpoint folder until it no longer changes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = pin(links), None
    while (now := links.select(state.alias("s")).first()["s"]) != before:
        before = now
        links = pin(star(star(links, both_ways=True), both_ways=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
