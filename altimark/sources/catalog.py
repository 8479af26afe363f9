"""The three layers as catalog databases, so stored tables can be queried by name with SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.sources.store import LAYERS, Warehouse

# Comment stored on each layer database, and the short label the layer listing shows.
LAYER_COMMENTS = {
    "staging": "Sources as read, and their cleaned copies",
    "reconciled": "One row per athlete, event, venue, weather month and performance",
    "dwh": "Star schema for the reports",
}
LAYER_LABELS = {
    "staging": "Layer 1: Raw Data",
    "reconciled": "Layer 2: Reconciled",
    "dwh": "Layer 3: Star Schema",
}


def register_layers(wh: Warehouse) -> None:
    """Create (or repoint) the ``staging``, ``reconciled`` and ``dwh`` databases at a load's tables.

    Tables are external: dropping a stale entry only forgets the name, the
    files of earlier loads are left as they are.
    """
    spark = wh.spark
    for layer, tables in LAYERS.items():
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT '{LAYER_COMMENTS[layer]}' "
            f"LOCATION '{wh.path}/{layer}'"
        )
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
            spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{wh.table_path(layer, name)}'")


def layer_catalog(spark: SparkSession) -> DataFrame:
    """(schema_name, layer_description) for each registered layer database."""
    present = [d.name for d in spark.catalog.listDatabases() if d.name in LAYER_LABELS]
    rows = [(name, LAYER_LABELS[name]) for name in LAYER_LABELS if name in present]
    return spark.createDataFrame(rows, "schema_name string, layer_description string")


def scan_layer(spark: SparkSession, table: str, columns: list[str] | None = None,
               predicate: str | Column | None = None) -> DataFrame:
    """Read a registered table with a projection and a predicate; both reach the Parquet scan."""
    df = spark.table(table)
    if columns:
        df = df.select(*columns)
    if predicate is not None:
        df = df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    return df
