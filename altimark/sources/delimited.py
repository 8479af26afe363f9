"""Delimited text files read in splits, with quoted line breaks, numbered in file order.

Spark's CSV reader either splits a file and tears records with line breaks apart, or reads it
whole in one task. Here the file is read as lines, in splits. A line begins a record if an even
number of quotes stands before it; how many there are before each split follows from one count
for each split. The few lines that continue a record are then joined to its first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from altimark.sources.store import stored

# Texts that stand for a missing value.
MISSING = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
           "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]
SPLIT = ["file", "block"]


def count_of(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def before_each(sizes: DataFrame, value: str) -> DataFrame:
    """Running total of ``value`` over the splits before each, from one row for each split."""
    earlier = Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*SPLIT, F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias("earlier"))


def mark_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to lines in file order: does a record begin there, and the last line of the split where one does.

    A line also tells how many quotes stand before its split (``earlier``).
    """
    split, quotes_before, own = None, 0, None
    for batch in batches:
        lines = pa.Table.from_batches([batch])
        quotes = pc.count_substring(lines["text"], '"').to_numpy()
        place = pa.table({k: lines[k] for k in SPLIT}).to_pandas()
        starts = np.flatnonzero((place != place.shift()).any(axis=1).to_numpy())
        numbers = lines["line"].to_numpy()
        begins, owns = np.empty(len(quotes), bool), []
        for first, end in zip(starts, [*starts[1:], len(quotes)]):
            here = tuple(place.iloc[first])
            if here != split:
                split, quotes_before, own = here, lines["earlier"][int(first)].as_py(), None
            before = quotes_before + np.cumsum(quotes[first:end]) - quotes[first:end]
            begins[first:end] = before % 2 == 0
            last = np.maximum.accumulate(np.where(begins[first:end], numbers[first:end], -1 if own is None else own))
            owns.append(last)
            quotes_before, own = before[-1] + quotes[end - 1], None if last[-1] < 0 else last[-1]
        own_lines = np.concatenate(owns) if owns else np.empty(0, np.int64)
        yield from lines.select([*SPLIT, "line", "text", "quotes"]).append_column("begins", pa.array(begins)).append_column(
            "own_line", pa.array(own_lines, pa.int64(), mask=own_lines < 0)).to_batches()


def read_records(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """``(file, block, line, record)``: whole records with their place; files count in the order of their names.

    Only lines of records with line breaks are shuffled and joined; all others pass as they are.
    """
    text = F.col("value") if charset == "UTF-8" else F.decode(F.col("value").cast("binary"), charset)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), text.alias("text"))
    lines = lines.withColumn("quotes", count_of(F.col("text"), '"').cast("long"))
    quotes = before_each(lines.groupBy(*SPLIT).agg(F.sum("quotes").alias("n")), "n")
    marked = lines.join(F.broadcast(quotes), SPLIT).select(*SPLIT, "line", "text", "quotes", "earlier").mapInArrow(
        mark_beginnings, "file string, block long, line long, text string, quotes long, begins boolean, own_line long")
    opened = F.col("begins") & (F.col("quotes") % 2 == 1)
    broken = stored(marked.where(opened | ~F.col("begins")), "broken_records")
    # Lines of one record share the place of its first; a record may go on in the next splits.
    sizes = broken.groupBy(*SPLIT).agg(F.max(F.when(opened, F.struct(*SPLIT, "line"))).alias("last"))
    carried = sizes.select(*SPLIT, F.last("last", ignorenulls=True).over(
        Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    own = F.when(F.col("own_line").isNotNull(), F.struct(*SPLIT, F.col("own_line").alias("line"))).otherwise(F.col("carried"))
    joined = broken.join(F.broadcast(carried), SPLIT).groupBy(own.alias("own")).agg(
        F.array_sort(F.collect_list(F.struct(*SPLIT, "line", "text"))).alias("lines"))
    whole = joined.select("own.*", F.array_join("lines.text", "\n").alias("record"))
    return marked.where(F.col("begins") & ~opened).select(*SPLIT, "line", F.col("text").alias("record")).unionByName(whole)


def parse_records(records: DataFrame, columns: list[str], sep: str) -> DataFrame:
    """Add ``fields`` (a struct of texts, null where missing) and ``n_fields`` to records.

    Missing fields at the end are null; fields beyond ``columns`` only show in ``n_fields``.
    """
    outside = F.regexp_replace("record", '"[^"]*"', "")
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    parsed = records.withColumn("parsed", F.from_csv("record", schema, options)).withColumn("n_fields", count_of(outside, sep) + 1)
    fields = [F.when(~F.col(f"parsed.`{c}`").isin(MISSING), F.col(f"parsed.`{c}`")).alias(c) for c in columns]
    return parsed.select(*SPLIT, "line", "record", "n_fields", F.struct(*fields).alias("fields"))


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Number stored rows 1..n in file order; splits are numbered apart and shifted by the sizes of earlier ones."""
    earlier = before_each(rows.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("n")), "n")
    place = F.row_number().over(Window.partitionBy(*SPLIT).orderBy("line"))
    return rows.join(F.broadcast(earlier), SPLIT).withColumn(name, F.col("earlier") + place)
