"""Streaming loads of result lines with Structured Streaming.

``clean_results_stream`` cleans lines as files arrive and appends them to the
clean results table through the file sink, whose commit log and the query's
checkpoint make a stopped and restarted query neither lose nor repeat a line.
``fact_load_stream`` keeps the fact table current: each micro-batch adds one version to a
store that only works out what the new lines change (see ``altimark.plans.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from altimark.plans.clean import CLEAN_RESULTS_COLUMNS, clean_results
from altimark.plans.incremental import FactStore
from altimark.plans.warehouse import stage_static_sources
from altimark.sources.raw import RESULTS_SCHEMA
from altimark.sources.store import Warehouse, new_run


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-name glob."""
    if path.endswith((".parquet", ".snappy.parquet")) and "*" not in path and "{" not in path:
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def result_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Result lines as a stream, oldest files first."""
    reader = spark.readStream.schema(RESULTS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def clean_results_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the cleaning stream; returns the running query.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    cleaned = clean_results(result_lines(spark, source, max_files_per_trigger)).select(*CLEAN_RESULTS_COLUMNS)
    writer = (
        cleaned.writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .queryName(f"clean_results_{abs(hash(sink)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_clean_results_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every result line present at ``source`` and return the clean results table."""
    clean_results_stream(spark, source, sink, checkpoint, max_files_per_trigger).awaitTermination()
    return spark.read.schema(clean_results_schema(spark)).parquet(sink)


def clean_results_schema(spark: SparkSession):
    empty = spark.createDataFrame([], RESULTS_SCHEMA)
    return clean_results(empty).select(*CLEAN_RESULTS_COLUMNS).schema


def fact_load_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                     gazetteer: DataFrame, temperatures: DataFrame, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Keep the fact table of a ``FactStore`` current as result lines arrive.

    Each micro-batch becomes one version of the store: its own lines are cleaned and linked, and of
    the earlier ones only those whose outcome they change. A replayed batch adds nothing, since
    lines are told apart by ``line_no``. The gazetteer and temperatures are staged once, at start.
    """
    static = new_run(spark, f"{store_root}/static")
    stage_static_sources(static, {"gazetteer": gazetteer, "temperatures": temperatures})

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Tables are read by the batch's own session, which the stream keeps apart.
        ours = Warehouse(batch.sparkSession, static.path)
        FactStore(batch.sparkSession, store_root).add_lines(
            batch, ours.table("staging", "clean_cities"), ours.table("staging", "clean_temperature"))

    writer = result_lines(spark, source, max_files_per_trigger).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
