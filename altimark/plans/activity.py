"""How many athletes were active in any period, from monthly summaries instead of all results.

A summary holds the athletes of a month as bits, one for each athlete key. Bits of several
months combine without counting anybody twice, which sums of monthly counts cannot do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_athletes(fact: DataFrame, dim_event: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``(event_group, month, bucket, athletes)``: bits of the athletes with a fact row in each month.

    Athlete keys are dense, so a bucket of 32,768 keys takes 4 KB.
    """
    rows = fact.join(dim_event.select("event_key", "event_group"), "event_key").join(
        dim_date.select("date_key", F.trunc("full_date", "month").alias("month")), "date_key")
    return rows.groupBy("event_group", "month", F.bitmap_bucket_number("athlete_key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("athlete_key")).alias("athletes"))


def athletes_between(summaries: DataFrame, first, last) -> DataFrame:
    """``(event_group, athletes)``: distinct athletes of the months from ``first`` to ``last``."""
    bits = summaries.where(F.col("month").between(first, last)).groupBy("event_group", "bucket").agg(
        F.bitmap_or_agg("athletes").alias("athletes"))
    return bits.groupBy("event_group").agg(F.sum(F.bitmap_count("athletes")).alias("athletes"))


def active_athletes(summaries: DataFrame) -> DataFrame:
    """Athletes of each event group and month: in the month, in the twelve months up to it, ever, and new ones.

    Every group has a row for every month from the first to the last of all groups.
    """
    span = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None:
        months = summaries.select("event_group", "month")
    else:
        calendar = F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("interval 1 month"))
        months = summaries.select("event_group").distinct().select("event_group", F.explode(calendar).alias("month"))

    by_time = Window.partitionBy("event_group", "bucket").orderBy("month")
    seen = F.bitmap_count(F.bitmap_or_agg("athletes").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    grown = summaries.select("event_group", "bucket", "month", F.bitmap_count("athletes").alias("now"), seen.alias("seen"))
    new = F.col("seen") - F.lag("seen", 1, 0).over(by_time)
    monthly = grown.withColumn("new", new).groupBy("event_group", "month").agg(
        F.sum("now").alias("athletes_month"), F.sum("new").alias("new_athletes"))

    # A month counts in its own year-long period and in those that end in the eleven months after it.
    periods = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months("month", i)))
    yearly = summaries.select("event_group", "bucket", "athletes", periods.alias("month")).groupBy(
        "event_group", "month", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("athletes")).alias("n"))
    yearly = yearly.groupBy("event_group", "month").agg(F.sum("n").alias("athletes_year"))

    joined = months.join(monthly, ["event_group", "month"], "left").join(yearly, ["event_group", "month"], "left")
    so_far = Window.partitionBy("event_group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("athletes_month", "athletes_year", "new_athletes")}
    return joined.select(
        "event_group", "month", count["athletes_month"], count["athletes_year"],
        F.coalesce(F.sum("new_athletes").over(so_far), F.lit(0)).alias("athletes_ever"), count["new_athletes"],
    )
