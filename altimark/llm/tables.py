"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from altimark.sources.store import scratch_path

BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers at most 4 MB at a time, from now on in this session.

    The default is a number of rows, which fills a worker's memory if texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and return it read back.

    A stored step is computed once however often it is read, and a lost executor
    repeats only the work after it. The folder is the one ``spark.checkpoint.dir`` names.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_rows(df: DataFrame, most: int) -> list:
    """All rows of a table that must stay small, as every task gets a copy; more than ``most`` are an error."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} rows cannot be sent to every task")
    return rows
