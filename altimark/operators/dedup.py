"""Keep-first deduplication as an aggregate.

The survivor of each group is the row with the smallest ordering tuple. It is
found with ``min`` over a struct, which Spark aggregates partially on the map
side, so every task sends at most one row per group to the shuffle: a group
holding a third of all rows costs no more than any other.

A struct of text fields is not a fixed-width aggregation buffer, so Spark
runs this as a sort-based aggregate: it spills instead of failing when a task
holds many groups. The aggregate also counts the rows of each group; ``min``
alone ignores duplicates, and the optimizer would then drop a ``distinct``
placed before it, so costly columns computed after that ``distinct`` would be
computed for every input row instead of once per distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altimark.functions.text import col_of


def nulls_last(c: str | Column) -> list[Column]:
    """Ordering terms that sort NULLs after every value."""
    return [col_of(c).isNull(), col_of(c)]


def keep_first(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order_by`` tuple is smallest (NULLs first unless wrapped)."""
    rest = [c for c in df.columns if c not in keys]
    order = [col_of(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    packed = F.struct(*order, F.struct(*rest).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"), F.count(F.lit(1)).alias("_rows"))
    # Every group has rows; reading the count keeps it, and so the distinct, in the plan.
    best = best.select(*keys, F.when(F.col("_rows") > 0, F.col("_best")).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)

