"""Streaming jobs: a restarted cleaning query neither loses nor repeats a line, and the
streaming fact load ends where a batch load of the same lines ends."""
import os
from collections import Counter

from pyspark.sql import functions as F

from altimark import jobs
from altimark.plans.clean import CLEAN_RESULTS_COLUMNS, clean_results
from altimark.sources.raw import RESULTS_SCHEMA
from altimark.streaming.results import run_clean_results_stream

# Made-up result lines, odd ones included (status codes, junk, padding, a repeated line).
LINES = [
    ("Ann Lee", "100 Metres", "11.20", "Paris (FRA)", "2020-06-01", "FRA", "female"),
    ("Bo Kim", "800 Metres", "1:50.10", "Roma (ITA)", "2020-06-02", "KOR", "male"),
    ("Cy Dee", "Marathon", "2:10:00", "Eugene (USA)", "2020-06-03", "USA", "M"),
    ("Di Fox", "Long Jump", "DNS", "Eugene (USA)", "2020-06-03", "USA", "W"),
    ("Ed Gun", "Shot Put", " 19.5 ", "Doha (QAT)", "2020-06-04", None, "Men"),
    ("Fa Ho", "LJ", "x", None, "bad date", "JAM", None),
    ("Ann Lee", "100 Metres", "11.20", "Paris (FRA)", "2020-06-01", "FRA", "female"),
    (None, "100 Metres", "10.00", "Paris (FRA)", "2020-06-01", "FRA", "male"),
]


def lines_df(spark, start, rows):
    data = [(start + i, *r, None, None, None, None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RESULTS_SCHEMA)


def test_restart_without_loss_or_repeats(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ckpt")
    first = lines_df(spark, 0, LINES[:4])
    second = lines_df(spark, 4, LINES[4:])
    first.write.parquet(f"{landing}/part=1")
    run_clean_results_stream(spark, landing, sink, ckpt, max_files_per_trigger=1)
    second.write.parquet(f"{landing}/part=2")
    out = run_clean_results_stream(spark, landing, sink, ckpt, max_files_per_trigger=1)
    expected = clean_results(first.unionByName(second)).select(*CLEAN_RESULTS_COLUMNS)
    got = out.select(*CLEAN_RESULTS_COLUMNS)
    assert got.count() == expected.count() == 5
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("line_no").count().where(F.col("count") > 1).count() == 0
