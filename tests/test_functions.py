"""Column expressions on small hand-built rows, band edges and odd values included."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from altimark.functions.bands import altitude_band, climate_zone, decade_label, temperature_band
from altimark.functions.marks import parse_mark
from altimark.functions.measures import altitude_adjusted, power_score, temperature_impact
from altimark.functions.people import athlete_name_key, normalize_gender
from altimark.functions.text import clean_place_name, iso_date, lenient_double, title_case, title_key, titled_key


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_mark(spark):
    got = one_col(spark, ["9.58", "1:40.91", "2:01:09", " 8.05 ", "DNF", " DNF ", "", None, "10.2h",
                          "1:2:3:4", "x", "1: 40.5", "NaN", "10.2d"], parse_mark, "string")
    assert got[:4] == [9.58, 100.91, 7269.0, 8.05]
    assert got[4:11] == [None] * 7
    assert got[11] == 100.5
    assert got[12:] == [None, None]


def test_clean_place_name(spark):
    got = one_col(spark, ["MÃ¡laga", "Zürich", "Tromsø", "GenÃ¨ve", None, "  St. John's  "], clean_place_name)
    assert got == ["MALAGA", "ZURICH", "TROMS", "GENAVE", "UNKNOWN", "ST. JOHNS"]


def test_lenient_double(spark):
    assert one_col(spark, ["12.9", "x", "", " 4.5 ", "1e3", "NaN"], lenient_double) == [12.9, None, None, 4.5,
                                                                                        1000.0, None]


def test_name_key(spark):
    got = one_col(spark, ["Sam O'Dea, Jr.", "A II JR", "A JR II", "  sam   ode ", "Zeñnor MIES"], athlete_name_key)
    assert got == ["SAM ODEA", "A", "A JR", "SAM ODE", "ZEÑNOR MIES"]


def test_title_case(spark):
    got = one_col(spark, ["ANNE-MARIE O'NEIL", "USA", "1ST PLACE", "", None], title_case)
    assert got == ["Anne-Marie O'Neil", "Usa", "1St Place", "", None]


def test_title_keys_meet_where_title_case_agrees(spark):
    # Made-up names; the last ones hold a Kelvin sign, a dotted capital I and a sharp s, whose case does not map back.
    names = ["ANNE-MARIE O'NEIL", "Anne-marie o'neil", "ANNE MARIE", "1ST PLACE", "", "JOSÉ", "José", "JOSE",
             "KIM", "\u212aIM", "A\u0130B", "AI\u0307B", "STRA\u1e9eE", "STRASSE", "\u1e9eA", "SSA"]
    titled = one_col(spark, names, title_case)
    keys, known = one_col(spark, names, title_key), one_col(spark, titled, titled_key)
    for i, key in enumerate(keys):
        assert [key == k for k in known] == [titled[i] == t for t in titled], names[i]


def test_gender(spark):
    assert one_col(spark, ["W", "Male", "Men", "Women", None, " f "], normalize_gender) == [
        "F", "M", "U", "U", "U", "F"]


def test_bands(spark):
    assert one_col(spark, [0.0, 500.0, 501.0, 1500.0, 1501.0, None, -3.0], altitude_band, "double") == [
        "Unknown", "Sea Level", "Moderate", "Moderate", "High", "Unknown", "Unknown"]
    assert one_col(spark, [9.99, 10.0, 18.0, 24.0, 30.0], temperature_band, "double") == [
        "Cold", "Cool", "Moderate", "Warm", "Hot"]
    assert one_col(spark, [23.49, -23.5, 40.0, 60.0, None], climate_zone, "double") == [
        "Tropical", "Subtropical", "Temperate", "Polar", "Unknown"]
    assert one_col(spark, [2019, 2020, 1999], decade_label, "int") == ["2010s", "2020s", "1990s"]


def score(spark, rows):
    df = spark.createDataFrame(rows, "r double, unit string, g string, a double, b double, c double")
    expr = power_score("r", F.lit("x"), "unit", "g", "a", "b", "c").cast("decimal(10,3)")
    return [v[0] for v in df.select(expr).collect()]


def test_power_score(spark):
    got = score(spark, [
        (10.0, "seconds", "M", 28.67, 18.0, 1.81),
        (26.0, "seconds", "M", 28.67, 18.0, 1.81),
        (9.0, "seconds", "M", 28.67, 18.0, 1.81),
        (11.0, "seconds", "F", 18.6, 21.0, 1.81),
        (8.0, "meters", "M", 79.42, 1.4, 1.4),
        (1.0, "meters", "M", 79.42, 1.4, 1.4),
        (10.0, "seconds", "U", 28.67, 18.0, 1.81),
        (10.0, "seconds", "M", None, None, None),
        (None, "seconds", "M", 28.67, 18.0, 1.81),
    ])
    assert got == [Decimal("1236.006"), Decimal("1236.006"), Decimal("1400.000"), Decimal("1200.917"),
                   Decimal("1115.042"), Decimal("2.202"), Decimal("500.000"), None, Decimal("500.000")]


def test_temperature_and_altitude(spark):
    df = spark.createDataFrame(
        [(31.0, "Sprint"), (31.0, "Distance"), (31.0, "Distance (Road)"), (None, "Sprint")], "t double, g string")
    got = [r[0] for r in df.select(temperature_impact("t", "g").cast("decimal(5,3)")).collect()]
    assert got == [Decimal("0.980"), Decimal("0.920"), Decimal("0.960"), Decimal("1.000")]
    df = spark.createDataFrame(
        [(10.0, 2300, "Sprint"), (800.0, 2300, "Distance"), (20.0, 2300, "Throws"), (8.0, 2300, "Jumps"),
         (3000.0, 2300, "Distance (Road)"), (10.0, 300, "Sprint"), (10.0, None, "Sprint")],
        "r double, alt int, g string",
    )
    got = [r[0] for r in df.select(altitude_adjusted("r", F.col("alt").cast("double"), "g").cast("decimal(10,3)")).collect()]
    assert got == [Decimal("10.190"), Decimal("710.480"), Decimal("19.531"), Decimal("7.874"),
                   Decimal("3000.000"), Decimal("10.000"), Decimal("10.000")]


@pytest.mark.parametrize("event,gender,mark,kept", [
    ("100 Metres", "M", 9.57, True), ("100 Metres", "M", 11.0, True), ("100 Metres", "M", 9.56, False),
    ("100 Metres", "M", 11.01, False), ("100 Metres", "U", 10.0, False), ("60 Metres", "M", 5.0, True),
])
def test_plausibility(spark, event, gender, mark, kept):
    from altimark.functions.rules import bounds_frame
    from altimark.operators.matching import first_rule_match
    from altimark.functions.measures import is_plausible, rule_table_for

    rules = first_rule_match(spark.createDataFrame([(event,)], "event string"), bounds_frame(spark), name="event")
    table = "M" if gender.upper() in ("M", "MALE", "MEN") else "F"
    row = rules.where(F.col("rule_table") == table).collect()
    lo_hi = (row[0]["min_time"], row[0]["max_time"]) if row else (None, None)
    df = spark.createDataFrame([(mark, event, "seconds", bool(row), lo_hi[0], lo_hi[1])],
                               "r double, e string, u string, has boolean, lo double, hi double")
    verdict = df.select(is_plausible("r", "e", "u", "has", "lo", "hi", F.lit(None), F.lit(None))).first()[0]
    assert verdict is kept
    assert rule_table_for(F.lit(gender)) is not None


def test_dates_need_ten_characters_and_real_days(spark):
    texts = ["2023-12-19", "2024-02-29", "2023-02-29", "2023-12-1 ", "2023-12-1T", "2023-1-019", " 023-12-19", "2023--1-19", "12023-12-19", "20a3-12-19"]
    read = spark.createDataFrame([(t,) for t in texts], "d string").select("d", iso_date("d").alias("day")).where("day is not null")
    assert [r.d for r in read.collect()] == ["2023-12-19", "2024-02-29"]
