"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the least node it can reach.

    Returns (node, component), one row per distinct node.  Each round every node takes
    the least label among its own and its neighbours' and then its label's label, so a
    chain shortens by half a round.  Labels travel by shuffled joins; a node with very
    many links is split by adaptive skew handling, and its incoming labels are reduced
    before they are shuffled.  Links with a null end are ignored.
    """
    links = links.where("a is not null and b is not null")
    both = checkpoint(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))))
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")))
    while True:
        heard = (both.join(labels, both.b == labels.node)
                 .select(both.a.alias("node"), "component")
                 .union(labels.select("node", "component"))
                 .groupBy("node").agg(F.min("component").alias("near")))
        roots = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        old = labels.select("node", F.col("component").alias("old"))
        # The label of a label is never greater than the label itself.
        new = checkpoint(heard.join(roots, "near").join(old, "node")
                         .select("node", F.col("far").alias("component"),
                                 (F.col("far") < F.col("old")).alias("changed")))
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels
