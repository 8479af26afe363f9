"""Banding of altitudes, temperatures and latitudes, and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from altimark.functions.text import col_of

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def altitude_band(c: str | Column) -> Column:
    """NULL or <= 0 Unknown; <= 500 Sea Level; <= 1500 Moderate; above High."""
    a = col_of(c)
    return (
        F.when(a.isNull() | (a <= 0), "Unknown")
        .when(a > 1500, "High")
        .when(a > 500, "Moderate")
        .otherwise("Sea Level")
    )


def temperature_band(c: str | Column) -> Column:
    """Celsius bands: < 10 Cold; < 18 Cool; < 24 Moderate; < 30 Warm; else Hot."""
    t = col_of(c)
    return (
        F.when(t < 10, "Cold").when(t < 18, "Cool").when(t < 24, "Moderate")
        .when(t < 30, "Warm").otherwise("Hot")
    )


def climate_zone(lat: str | Column) -> Column:
    """By absolute latitude: < 23.5 Tropical; < 40 Subtropical; < 60 Temperate; else Polar."""
    a = F.abs(col_of(lat))
    return (
        F.when(a.isNull(), "Unknown").when(a < 23.5, "Tropical").when(a < 40, "Subtropical")
        .when(a < 60, "Temperate").otherwise("Polar")
    )


def month_name(month: str | Column) -> Column:
    """English month name of a month number 1-12, else NULL."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), col_of(month).cast("int"))


def month_season(month: str | Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, else Fall; NULL Unknown."""
    m = col_of(month)
    return (
        F.when(m.isNull(), "Unknown").when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring").when(m.isin(6, 7, 8), "Summer").otherwise("Fall")
    )


def competition_season(month: str | Column) -> Column:
    """November to March is the indoor season, April to October outdoor."""
    return F.when(col_of(month).isin(11, 12, 1, 2, 3), "Indoor").otherwise("Outdoor")


def decade_label(year: str | Column) -> Column:
    """``2019`` gives ``2010s``."""
    return F.concat((F.floor(col_of(year) / 10) * 10).cast("bigint").cast("string"), F.lit("s"))
