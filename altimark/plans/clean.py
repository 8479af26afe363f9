"""Staging and cleaning jobs: raw sources to typed, standardised tables.

All three cleaning jobs are narrow transformations except the two
aggregations (city deduplication and monthly temperature means), which Spark
combines on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.functions.bands import altitude_band, temperature_band
from altimark.functions.events import EVENT_ALIASES, standard_event
from altimark.functions.marks import MAX_RESULT, MIN_RESULT, parse_mark
from altimark.functions.text import WHITESPACE, clean_place_name, lenient_double, strip_field
from altimark.operators.dedup import keep_first
from altimark.session import shared_dir

# Default altitude (metres) for gazetteer entries without a usable elevation.
DEFAULT_ALTITUDE = 100.0
# Years of temperature readings kept.
MIN_YEAR, MAX_YEAR = 1935, 2023
# A mean of monthly means above this is taken as Fahrenheit.
FAHRENHEIT_THRESHOLD = 40.0

CLEAN_RESULTS_COLUMNS = [
    "line_no", "athlete_name", "event_name", "result_value", "result_numeric", "venue_name",
    "competition_date", "nationality", "gender", "wind_reading", "pos", "event_clean",
    "competition_level", "data_source",
]


def stage_cities(gazetteer: DataFrame) -> DataFrame:
    """The six gazetteer fields used downstream, as text, plus the entry id."""
    return gazetteer.select(
        "geonameid",
        F.col("name").alias("City"),
        F.col("country_code").alias("Country"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        F.col("population").alias("Population"),
        F.col("elevation").alias("Altitude"),
    )


def clean_results(raw_results: DataFrame, min_result: float = MIN_RESULT, max_result: float = MAX_RESULT) -> DataFrame:
    """Result lines with an athlete, an event and a parsable mark in range.

    The athlete is trimmed and upper-cased, the mark parsed into seconds or
    metres and the event mapped to its standard name; the venue is kept as
    written. Repeated lines are all kept.
    """
    df = raw_results.where(
        F.col("competitor").isNotNull() & F.col("event").isNotNull() & F.col("mark").isNotNull()
    )
    # Taken from an array, or the optimizer would copy the parser into both ends of the range check.
    df = df.select("*", F.explode(F.array(parse_mark("mark"))).alias("result_numeric"))
    df = df.where(F.col("result_numeric").between(min_result, max_result))
    return df.select(
        "line_no",
        F.upper(strip_field("competitor")).alias("athlete_name"),
        F.col("event").alias("event_name"),
        F.col("mark").alias("result_value"),
        "result_numeric",
        F.col("venue").alias("venue_name"),
        F.col("meet_date").alias("competition_date"),
        F.col("nat").alias("nationality"),
        F.col("sex").alias("gender"),
        F.col("wind").alias("wind_reading"),
        "pos",
        standard_event("event").alias("event_clean"),
        F.lit("Professional").alias("competition_level"),
        F.lit("World_Athletics").alias("data_source"),
    )


def clean_cities(raw_cities: DataFrame, default_altitude: float = DEFAULT_ALTITUDE) -> DataFrame:
    """One geocoded, banded row per cleaned city and country; the lowest entry id survives."""
    df = raw_cities.select(
        "geonameid",
        clean_place_name("City").alias("city_name"),
        clean_place_name("Country").alias("country_name"),
        lenient_double("Latitude").alias("latitude"),
        lenient_double("Longitude").alias("longitude"),
        F.coalesce(lenient_double("Altitude"), F.lit(default_altitude)).alias("altitude"),
    ).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    df = keep_first(df, ["city_name", "country_name"], ["geonameid"])
    return df.select(
        "city_name", "country_name", "latitude", "longitude", "altitude",
        altitude_band("altitude").alias("altitude_category"),
        F.lit("GeoNames_Cleaned").alias("data_source"),
        "geonameid",
    )


def monthly_means(readings: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Mean reading per (City, Country, Month) as spelled; sentinel values are not removed."""
    kept = readings.where(
        F.col("avg_temperature").isNotNull() & F.col("year").between(min_year, max_year)
        & F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("month").isNotNull()
    )
    return kept.groupBy(
        F.col("city").alias("City"), F.col("country").alias("Country"), F.col("month").alias("Month")
    ).agg(F.avg("avg_temperature").alias("AvgTemperature"))


def unit_check(monthly: DataFrame, threshold: float = FAHRENHEIT_THRESHOLD) -> DataFrame:
    """One row: number of monthly groups, their mean, and whether that mean reads as Fahrenheit."""
    return monthly.agg(
        F.count("*").alias("monthly_groups"),
        F.avg("AvgTemperature").alias("mean_of_means"),
    ).withColumn("converted", F.col("mean_of_means") > threshold)


def clean_temperatures(readings: DataFrame, threshold: float = FAHRENHEIT_THRESHOLD) -> DataFrame:
    """Monthly means in Celsius with a temperature band.

    The unit is decided once for the whole table (one scalar computed from
    the aggregated means), then every row is converted or none is.
    """
    shared_dir(readings.sparkSession)  # names the folder for the checkpoint
    monthly = monthly_means(readings).checkpoint()
    converted = unit_check(monthly, threshold).first()["converted"]
    temp = (F.col("AvgTemperature") - 32) * 5 / 9 if converted else F.col("AvgTemperature")
    return monthly.select(
        "City", "Country", F.col("Month").cast("int").alias("Month"), temp.alias("AvgTemperature")
    ).select(
        "*",
        temperature_band("AvgTemperature").alias("temperature_category"),
        F.lit("City_Temperature").alias("data_source"),
    )


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


# The same white space the Spark job trims, as a character class.
_WS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]"

# DuckDB statement over the raw results that states what ``clean_results`` returns.
CLEAN_RESULTS_SQL = f"""
WITH aliases(name, std) AS (
    VALUES {", ".join(f"({_sql_text(k)}, {_sql_text(v)})" for k, v in EVENT_ALIASES.items())}
), t AS (
    SELECT *, regexp_replace(mark, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM meet_results
    WHERE competitor IS NOT NULL AND event IS NOT NULL AND mark IS NOT NULL
), n AS (
    SELECT *, len(string_split(s, ':')) AS k,
        [CASE WHEN regexp_matches(regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g'),
                                  '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
              THEN CAST(regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END
         FOR x IN string_split(s, ':')] AS v
    FROM t
), r AS (
    SELECT *, CASE
            WHEN s IN ('DNF', 'DQ', 'DNS', 'NM', '') THEN NULL
            WHEN k = 1 THEN v[1]
            WHEN k = 2 THEN v[1] * 60 + v[2]
            WHEN k = 3 THEN v[1] * 3600 + v[2] * 60 + v[3]
        END AS result_numeric
    FROM n
)
SELECT line_no, upper(regexp_replace(competitor, '^{_WS}+|{_WS}+$', '', 'g')) AS athlete_name,
       event AS event_name, mark AS result_value, result_numeric, venue AS venue_name,
       meet_date AS competition_date, nat AS nationality, sex AS gender, wind AS wind_reading, pos,
       coalesce(a.std, event) AS event_clean, 'Professional' AS competition_level,
       'World_Athletics' AS data_source
FROM r LEFT JOIN aliases a ON a.name = r.event
WHERE result_numeric BETWEEN 0.1 AND 50000
"""


# DuckDB statements over the raw readings that state what ``unit_check`` and
# ``clean_temperatures`` return: monthly means as spelled, one unit decision for
# the whole table, then the band on the final value.
_MONTHLY_MEANS_SQL = f"""
monthly AS (
    SELECT city AS City, country AS Country, CAST(month AS INTEGER) AS Month,
           avg(avg_temperature) AS t
    FROM temperature_readings
    WHERE avg_temperature IS NOT NULL AND year BETWEEN {MIN_YEAR} AND {MAX_YEAR}
      AND city IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
    GROUP BY city, country, month
)"""

TEMPERATURE_UNIT_CHECK_SQL = f"""
WITH {_MONTHLY_MEANS_SQL}
SELECT CAST(count(*) AS BIGINT) AS monthly_groups, avg(t) AS mean_of_means,
       avg(t) > {FAHRENHEIT_THRESHOLD} AS converted
FROM monthly
"""

CLEAN_TEMPERATURES_SQL = f"""
WITH {_MONTHLY_MEANS_SQL}, celsius AS (
    SELECT City, Country, Month,
           CASE WHEN (SELECT avg(t) FROM monthly) > {FAHRENHEIT_THRESHOLD} THEN (t - 32) * 5 / 9 ELSE t END
               AS AvgTemperature
    FROM monthly
)
SELECT City, Country, Month, AvgTemperature,
       CASE WHEN AvgTemperature < 10 THEN 'Cold' WHEN AvgTemperature < 18 THEN 'Cool'
            WHEN AvgTemperature < 24 THEN 'Moderate' WHEN AvgTemperature < 30 THEN 'Warm'
            ELSE 'Hot' END AS temperature_category,
       'City_Temperature' AS data_source
FROM celsius
"""
