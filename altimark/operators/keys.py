"""Surrogate keys 1..n without a single-partition window.

Rows are numbered in the order of a hash of their natural key. The hash range is cut
into contiguous buckets, rows are numbered within each bucket and shifted by the running
total of the bucket sizes. Only the bucket size table (one row per bucket, so its size is
fixed by the bucket count) is broadcast. The order does not depend on where the range is
cut, so neither the physical layout nor any setting changes a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from altimark.functions.text import col_of


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: list[str | Column],
    *,
    leading: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering the rows 1..n.

    ``order_by`` must identify a row uniquely; it fixes the order of
    rows with equal hashes. ``leading`` is an optional small non-negative integer that is
    numbered first (all rows with 0 before all rows with 1, and so on), for
    tables where a group of rows must take the lowest keys.
    """
    bits = ((buckets or default_buckets(df)) - 1).bit_length()
    order_cols = [col_of(c) for c in order_by]
    hashed = df.withColumn("_hash", F.xxhash64(*order_cols))
    bucket = F.shiftright("_hash", 64 - bits) if bits else F.lit(0).cast("bigint")
    if leading is not None:
        bucket = leading.cast("bigint") * (1 << bits) + bucket
    bucketed = hashed.withColumn("_bucket", bucket)
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *order_cols))
    )
    # Bucket sizes are counted from the input, combined on the map side: each task
    # sends one row per bucket, not every row a second time.
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset", "_hash")
    )


def extend_keys(df: DataFrame, key_col: str, natural: list[str], known: DataFrame, after: int | None = None) -> DataFrame:
    """Add ``key_col``: the key that ``known`` has for the same natural key, else one after all keys of ``known``.

    ``known`` holds ``natural`` and ``key_col``, so a row keeps its key for as long as it exists,
    whatever arrives later. Nulls in a natural key count as equal. Where ``known`` is only a part of
    the keys given out, ``after`` is the highest of all.
    """
    names = [f"_known_{c}" for c in natural]
    keys = known.select(key_col, *[F.col(c).alias(n) for c, n in zip(natural, names)])
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(natural, names)]
    # Read twice: once for the rows with a key, once to number the others.
    matched = df.join(keys, same, "left").drop(*names).checkpoint()
    top = after if after is not None else known.agg(F.max(key_col)).first()[0] or 0
    new = assign_keys(matched.where(F.col(key_col).isNull()).drop(key_col), key_col, natural)
    return matched.where(F.col(key_col).isNotNull()).unionByName(new.withColumn(key_col, F.col(key_col) + top))
