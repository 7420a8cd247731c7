"""Connected regions of many graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.operators.materialize import store


def connected_regions(nodes: DataFrame, links: DataFrame, graph: str, node: str) -> DataFrame:
    """``nodes`` (one row per ``graph`` and ``node``) with ``region_id``, the smallest node
    connected with each; a node without links is its own region.

    ``links`` holds (``graph``, ``node``, ``other``), in one direction or both. In every
    round a node with smaller ones next to it merges into the smallest, and so on down to
    nodes that have no smaller one next to them. Only links between nodes that are still
    apart go on to the next round, so all links are read in the first round alone and what
    is stored shrinks from round to round."""
    def undirected(a: str, b: str) -> list:
        return [graph, F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    links = store(links.select(*undirected(node, "other")).where("a <> b").distinct())
    regions = nodes.select(graph, node, F.col(node).alias("region_id"))
    while not links.isEmpty():
        merged = _followed(store(links.groupBy(graph, "a").agg(F.min("b").alias("b"))), graph)
        for end in ("a", "b"):
            links = _renamed(links, merged, graph, end)
        links = store(links.select(*undirected("a", "b")).where("a <> b").distinct())
        regions = _renamed(regions, merged, graph, "region_id")
    return regions


def _followed(steps: DataFrame, graph: str) -> DataFrame:
    """``steps`` from each node ``a`` to a smaller one ``b``, followed to where no step leads on.

    Each pass doubles the length of the steps."""
    while True:
        further = steps.select(graph, F.col("a").alias("b"), F.col("b").alias("_further"))
        doubled = store(steps.join(further, [graph, "b"], "left").select(
            graph, "a", F.coalesce("_further", "b").alias("b"), F.col("_further").isNotNull().alias("moved")
        ))
        if doubled.where("moved").isEmpty():
            return steps
        steps = doubled.drop("moved")


def _renamed(rows: DataFrame, merged: DataFrame, graph: str, column: str) -> DataFrame:
    """``rows`` where ``column`` names the node that the one it named has merged into."""
    names = merged.select(graph, F.col("a").alias(column), F.col("b").alias("_into"))
    joined = rows.join(names, [graph, column], "left").withColumn(column, F.coalesce("_into", column))
    return joined.select(*rows.columns)
