"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of the edges ``a``, ``b`` (longs).

    Each round gives a node the smallest label among its neighbours, then the label of its label, so that long
    chains need few rounds. Minima are combined before each shuffle, and rounds are written to the checkpoint
    folder, so a lost executor repeats one round at most. No edges give no rows.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.where("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("near")).agg(
            F.min("component").alias("least"))
        joined = labels.join(near, labels["node"] == near["near"]).select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        after = cut_lineage(joined.join(jump, "next").select("node", "old", F.least("next", "further").alias("component")))
        if not after.where("component <> old").limit(1).count():
            return after.select("node", "component")
        labels = after.select("node", "component")
