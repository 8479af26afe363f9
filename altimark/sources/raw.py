"""Readers for the three raw sources, with explicit schemas.

The tables are read as published: text stays text, nothing is trimmed, and
only the declared numeric columns are typed. Parquet tables are read by column
name; the original delimited files (results ``;``-separated UTF-8 with a
header, a headerless Latin-1 gazetteer and comma-separated temperatures) are
supported too and mapped onto the same columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from altimark.sources.delimited import number_rows, parse_records, read_records
from altimark.sources.store import stored

S = T.StringType()

RESULTS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("competitor", S), T.StructField("event", S), T.StructField("mark", S),
    T.StructField("venue", S), T.StructField("meet_date", S), T.StructField("nat", S),
    T.StructField("sex", S), T.StructField("dob", S), T.StructField("rank", T.IntegerType()),
    T.StructField("wind", T.DoubleType()), T.StructField("pos", S),
    T.StructField("results_score", T.DoubleType()),
])

GAZETTEER_COLUMNS = [
    "geonameid", "name", "asciiname", "alternatenames", "latitude", "longitude",
    "feature_class", "feature_code", "country_code", "cc2", "admin1_code", "admin2_code",
    "admin3_code", "admin4_code", "population", "dem", "elevation", "continent",
    "modification_date",
]
GAZETTEER_SCHEMA = T.StructType(
    [T.StructField("geonameid", T.LongType(), False)]
    + [T.StructField(c, S) for c in GAZETTEER_COLUMNS[1:]]
)

TEMPERATURE_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType(), False),
    T.StructField("region", S), T.StructField("country", S), T.StructField("state", S),
    T.StructField("city", S), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("avg_temperature", T.DoubleType()),
])

# Header names of the delimited results file and the columns they fill.
RESULTS_CSV_COLUMNS = {
    "Competitor": "competitor", "Event": "event", "Mark": "mark", "Venue": "venue",
    "Date": "meet_date", "Nat": "nat", "Sex": "sex", "DOB": "dob", "Rank": "rank",
    "Wind": "wind", "Pos": "pos", "Results Score": "results_score",
}
# Header names of the delimited temperature file and the columns they fill.
TEMPERATURE_CSV_COLUMNS = {
    "Region": "region", "Country": "country", "State": "state", "City": "city",
    "Month": "month", "Day": "day", "Year": "year", "AvgTemperature": "avg_temperature",
}


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Result lines (one row per line of the results file) from a Parquet table."""
    return spark.read.schema(RESULTS_SCHEMA).parquet(path)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GAZETTEER_SCHEMA).parquet(path)


def read_temperatures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TEMPERATURE_SCHEMA).parquet(path)


def _typed(fields: DataFrame, schema: T.StructType, names: dict[str, str]) -> DataFrame:
    """Fields by their header names as the columns of ``schema``; those without a field are null."""
    found = set(fields.schema["fields"].dataType.names)
    source = {column: name for name, column in names.items() if name in found}
    return fields.select(*[
        (F.col(f.name) if f.name in fields.columns else
         F.col(f"fields.`{source[f.name]}`").try_cast(f.dataType) if f.name in source else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def _with_header(spark: SparkSession, path: str, sep: str) -> tuple[DataFrame, DataFrame]:
    """Parsed records below the header, stored, apart from those with more fields than it: (rows, left out)."""
    records = read_records(spark, path)
    header = records.orderBy("file", "block", "line").select("record").first()
    text = header.record if header else ""
    names = [name.strip() for name in next(csv.reader([text], delimiter=sep), [])]
    parsed = stored(parse_records(records.where(F.col("record") != text), names, sep).drop("record"), "parsed_records")
    return parsed.where(F.col("n_fields") <= len(names)), parsed.where(F.col("n_fields") > len(names))


def read_results_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Result lines of a ``;``-separated UTF-8 file with a header, and the records left out of them.

    Left out are records with more fields than the header. ``line_no`` numbers the others from 1, in file order.
    """
    rows, left_out = _with_header(spark, path, ";")
    return _typed(number_rows(rows, "line_no"), RESULTS_SCHEMA, RESULTS_CSV_COLUMNS), left_out


def read_gazetteer_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless Latin-1 gazetteer with 19 positional fields."""
    rows = parse_records(read_records(spark, path, "ISO-8859-1"), GAZETTEER_COLUMNS, sep)
    return _typed(rows, GAZETTEER_SCHEMA, {c: c for c in GAZETTEER_COLUMNS})


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated daily readings with a header; ``reading_id`` numbers them from 1, in file order."""
    rows, _ = _with_header(spark, path, ",")
    return _typed(number_rows(rows, "reading_id"), TEMPERATURE_SCHEMA, TEMPERATURE_CSV_COLUMNS)
