"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.storage import joinable, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with.

    Returns ``node`` and ``component``, for the nodes that have a link. Each round
    points every node at the smallest one it knows of, first from its larger
    neighbours and then from its smaller ones, until the links form stars. Rounds
    grow with the logarithm of the graph's size, and a node with very many links
    is only ever aggregated and joined, never gathered."""
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, rows = None, links.count()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("lowest")).withColumn("lowest", F.least("a", "lowest"))
        lowest = joinable(lowest, 2 * rows)
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        larger = larger.where("a <> b").distinct()

        lowest = larger.groupBy("a").agg(F.min("b").alias("lowest"))
        smaller = larger.join(joinable(lowest, 2 * rows), "a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).where("a <> b")
        links = stored(smaller.unionByName(lowest.withColumnRenamed("lowest", "b")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, rows = now, now[0]
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
