"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``links`` (a, b); the component is its smallest node.

    In each round a node takes the smallest label among its neighbours' and its own, and then
    the label of that label, so the rounds grow with the logarithm of the longest path in usual
    graphs.  Labels are written to the checkpoint folder between rounds; counts alone reach the
    Spark driver.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("new"))
        target = labels.select(F.col("node").alias("new"), F.col("component").alias("jump"))
        moved = materialize(
            lower.join(target, "new", "left").select("node", F.coalesce("jump", "new").alias("label"), "new", "component")
            .select("node", F.least("label", "new").alias("label"), "component")
        )
        labels = moved.select("node", F.col("label").alias("component"))
        if moved.where("label != component").isEmpty():
            return labels
