"""What a load must not depend on, and what it must notice."""

import os

import pytest
from pyspark.sql import functions as F

from altimark import jobs
from altimark.operators.keys import assign_keys
from altimark.plans.validation import LoadFailed, constraint_audit

TABLES = ("meet_results", "gazetteer", "temperature_readings")


@pytest.fixture
def small_source(spark, data_dir, tmp_path):
    """A folder with few result lines and all places and readings, free to change."""
    source = os.path.join(data_dir, "sf0.001")
    for table in TABLES:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        df = df.where("line_no < 600") if table == "meet_results" else df
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_keys_do_not_depend_on_the_number_of_buckets(spark):
    df = spark.range(500).select(F.concat(F.lit("n"), "id").alias("name"))
    numbered = [
        {r["name"]: r["k"] for r in assign_keys(df, "k", ["name"], buckets=n).collect()} for n in (1, 4, 7, 64)
    ]
    assert all(n == numbered[0] for n in numbered)
    assert sorted(numbered[0].values()) == list(range(1, 501))


def test_wind_that_does_not_fit_fails_a_report_each_time(spark, small_source):
    lines = spark.read.parquet(f"{small_source}/meet_results.parquet")
    gale = lines.where("mark rlike '^[0-9.]+$'").withColumn("line_no", F.col("line_no") + 100_000).withColumn("wind", F.lit(250.0))
    gale.withColumn("meet_date", F.lit("2001-02-03")).write.mode("append").parquet(f"{small_source}/meet_results.parquet")
    jobs.dim_venue(spark, small_source)
    for _ in range(2):
        with pytest.raises(LoadFailed, match="wind_reading fits"):
            jobs.country_rollup(spark, small_source)
