"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.session import checkpoint


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is its component's least node.

    Each round points every node's larger neighbours, then the node and its smaller ones, to
    the least of them, which shortens a chain of any length by more than half.  Minima are
    aggregated before the joins, so a node with very many neighbours costs one row per task.
    Ends when a round changes nothing.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = checkpoint(links)
    before, now = None, _signature(links)
    while now != before:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where(F.col("root") > F.col("node")).join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where(F.col("root") != F.col("least")).select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        links = checkpoint(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, now = now, _signature(links)
    nodes = edges.select("a").union(edges.select("b")).toDF("node").distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
