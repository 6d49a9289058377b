"""Connected components of a large sparse graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); component: the smallest node reachable.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so the distance that labels travel doubles from pass to
    pass. Links may repeat; rows with a null end are no links.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(ends.select("a", "b").union(ends.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        near = (links.join(labels.select(F.col("node").alias("b"), F.col("component").alias("reached")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("reached").alias("reached")))
        step = labels.join(near, "node").select("node", F.col("component").alias("was"),
                                                F.least("component", "reached").alias("via"))
        # The labels before this pass: one hop further from the label just taken.
        hop = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        labels = stored(step.join(hop, "via").select("node", F.col("beyond").alias("component"),
                                                     (F.col("beyond") < F.col("was")).alias("moved")), "labels")
    return labels.select("node", "component")
