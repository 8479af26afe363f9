"""Layered table storage: staging, reconciled and dwh tables as Parquet.

Each load writes a complete new run folder and, once every table is in place,
a small completion marker. Readers always open the newest completed run, so a
rerun replaces every table at once, a load stopped half-way is never seen, and
nothing is ever appended twice. Writing each layer also cuts the lineage:
later jobs read stored files, so a lost executor only recomputes one layer.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.session import shared_dir

# The tables of a full load, by layer, in dependency order.
LAYERS = {
    "staging": ["raw_results", "raw_cities", "raw_temperature",
                "clean_results", "clean_cities", "clean_temperature"],
    "reconciled": ["athletes", "events", "venues", "weather_conditions", "performances"],
    "dwh": ["dim_date", "dim_venue", "dim_event", "dim_athlete", "dim_weather", "fact_performance"],
}
MARKER = "_LOAD_COMPLETE"
MARKER_SCHEMA = "run string, source string, finished_ms long, code string, state string"


def _code_version() -> str:
    """Digest of the warehouse's source: a load written by other code is never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        if os.path.basename(folder) == "llm":  # no part of the warehouse
            continue
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                digest.update(name.encode() + fh.read())
    return digest.hexdigest()[:16]


CODE_VERSION = _code_version()


@dataclass
class Warehouse:
    spark: SparkSession
    path: str

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.path}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, sort_within: list[str] | None = None) -> DataFrame:
        """Write a table of this run and return it read back from storage."""
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        df.write.mode("errorifexists").parquet(self.table_path(layer, name))
        return self.table(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to a table of this run, which may not exist yet, and return it read back from storage."""
        df.write.mode("append").parquet(self.table_path(layer, name))
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(layer, name))

    def mark_complete(self, source: str, state: str = "") -> None:
        """Publish the run; ``state`` tells which version of the source files it was loaded from."""
        marker = self.spark.createDataFrame(
            [(self.path, source, int(time.time() * 1000), CODE_VERSION, state)], MARKER_SCHEMA
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{MARKER}")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the load runs of one source folder, under the shared folder."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode() if "://" not in source_dir
                          else source_dir.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/altimark-warehouse/{digest}"


def new_run(spark: SparkSession, root: str) -> Warehouse:
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, f"{root}/runs/{run_id}")


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and modification times of all files under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return "-".join(map(str, found))


def latest_run(spark: SparkSession, root: str, state: str | None = None) -> Warehouse | None:
    """Newest run whose completion marker exists, loaded from source files in ``state`` if given; else None."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{root}/runs/*/{MARKER}")
        if state is not None:
            markers = markers.where(F.col("state") == state)
        row = markers.where(F.col("code") == CODE_VERSION).agg(F.max("run").alias("run")).first()
    except AnalysisException:
        return None
    if row is None or row["run"] is None:
        return None
    return Warehouse(spark, row["run"])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/altimark-scratch/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and return it read back.

    Unlike a checkpoint, the table tells the optimizer its real size, which a loop over
    joins needs: estimates would multiply with every pass.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
