"""Connected components of a graph given as an edge table, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` so that nodes share a label if a path joins them.

    Returns ``(node, label)``, one row per node; the label is one of the component's
    nodes. Node values should be hashes: each pass merges a node into the smallest
    node next to it, and in hashed order long chains shrink by a constant factor, so
    the number of passes grows with the logarithm of the longest chain. A pass only
    keeps edges between nodes not yet merged, and no task ever holds a whole component:
    minima are combined before the shuffle, and joins on a busy node read stored
    tables, which adaptive execution can split. Null ends are ignored, loops give
    their node a component of its own.
    """
    pairs = edges.where("a is not null and b is not null")
    back = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = stored(pairs.select("a", "b").unionByName(back).distinct(), "edges")
    merges = []
    while True:
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        step = stored(nearest.select("a", F.least("a", "m").alias("m")), "merges")
        merges.append(step)
        left = step.select("a", F.col("m").alias("ma"))
        right = step.select(F.col("a").alias("b"), F.col("m").alias("mb"))
        both = both.where("a <> b").join(left, "a").join(right, "b").where("ma <> mb")
        both = stored(both.select(F.col("ma").alias("a"), F.col("mb").alias("b")).distinct(), "edges")
        if both.isEmpty():
            break
    labels = merges[0].select(F.col("a").alias("node"), F.col("m").alias("label"))
    for step in merges[1:]:
        labels = labels.join(step.select(F.col("a").alias("label"), "m"), "label", "left").select(
            "node", F.coalesce("m", "label").alias("label")
        )
    return labels
