"""Star-schema dimensions published from the reconciled entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.functions.bands import competition_season, decade_label, month_name
from altimark.operators.keys import assign_keys

MIN_VENUE_ALTITUDE, MAX_VENUE_ALTITUDE = 0, 4000

DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "season", "competition_level",
                    "is_championship_year", "decade", "month_name", "quarter"]


def dim_date(performances: DataFrame) -> DataFrame:
    """One row per distinct competition date that occurs (not a calendar)."""
    dates = performances.select(F.col("competition_date").alias("full_date")).where(
        F.col("full_date").isNotNull()
    ).distinct()
    out = dates.select(
        "full_date",
        F.year("full_date").alias("year"),
        competition_season(F.month("full_date")).alias("season"),
        F.lit(None).cast("string").alias("competition_level"),
        (F.year("full_date") % 2 == 1).alias("is_championship_year"),
        decade_label(F.year("full_date")).alias("decade"),
        month_name(F.month("full_date")).alias("month_name"),
        F.quarter("full_date").alias("quarter"),
    )
    return assign_keys(out, "date_key", ["full_date"]).select(*DIM_DATE_COLUMNS)


def dim_athlete(athletes: DataFrame) -> DataFrame:
    return athletes.select(
        "athlete_key", "athlete_name",
        F.col("nationality_standardized").alias("nationality"),
        "nationality_code", "gender",
    )


def dim_event(events: DataFrame) -> DataFrame:
    return events.select(
        "event_key", "event_name", "event_category", "event_group", "distance_meters",
        "measurement_unit", F.coalesce(F.col("gender"), F.lit("Mixed")).alias("gender"),
        "is_outdoor_event",
    )


def dim_venue(venues: DataFrame, lo: int = MIN_VENUE_ALTITUDE, hi: int = MAX_VENUE_ALTITUDE) -> DataFrame:
    """Venues with a known altitude between ``lo`` and ``hi`` metres inclusive."""
    return venues.where(F.col("altitude").between(lo, hi)).select(
        "venue_key", "venue_name", "city_name", "country_code", "latitude", "longitude",
        "altitude", "altitude_category", "climate_zone",
    )


def dim_weather(weather: DataFrame) -> DataFrame:
    return weather.select(
        "weather_key", "venue_name", "month_name", "temperature", "temperature_category",
        "season_category", "has_actual_data",
    )
