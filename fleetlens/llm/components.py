"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each node of ``edges`` with the smallest node it can reach: (node, component).

    Every round takes the smallest label among neighbours and then follows that label once more, so
    the rounds needed grow with the logarithm of a component's diameter.  Labels are checkpointed
    each round, which bounds the lineage and survives lost executors.  Rows with a null end, self
    loops and repeated edges are harmless; an empty table gives an empty result.
    """
    pairs = edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).where("src <> dst")
    both = pairs.union(pairs.select("dst", "src")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component"))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        taken = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("label")
        )
        ahead = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        updated = (
            taken.join(ahead, "label")
            .select("node", F.least("label", "beyond").alias("next"), "component")
            .checkpoint()
        )
        labels = updated.select("node", F.col("next").alias("component"))
        if updated.where("next <> component").isEmpty():
            return labels
