"""Connected components of a graph that lives in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), the smallest node that can be reached.

    Large-star and small-star steps in turn: every node hangs its larger
    neighbours, then its smaller ones, on the smallest of them, until all links
    point to the smallest node of their component. The number of steps grows
    with the logarithm of the longest path, and a node with very many links is
    summed up in parts. Only a count and a checksum per step reach the driver.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
