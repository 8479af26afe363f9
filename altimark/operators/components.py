"""Groups of rows that belong together through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.sources.store import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, label)``: for every node of ``links(a, b)`` the smallest node that a path leads to.

    In each pass a node takes the smallest label among its neighbours, then the label of
    that label, so the distance covered about doubles. A pass is joins and a grouped
    minimum, and its result is stored: no task holds a whole group.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = stored(links.select("a", "b").unionByName(back).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = stored(closer.join(ahead, "via").select("node", "old", F.least("via", "next").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
