"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node of
    ``links`` (a, b).

    Alternates two steps until nothing changes: every node passes the smallest
    neighbour it knows to its larger neighbours, then to its smaller ones. Both
    are a grouped minimum and a join, so a node with very many links is spread
    over tasks. Each step is written before the next reads it."""
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, seen = stored(ordered.distinct(), "links"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = stored(larger.distinct(), "links")
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        smaller = wide.join(low, "a")
        now = stored(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(low.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
