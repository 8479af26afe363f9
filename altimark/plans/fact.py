"""Fact load: star join, plausibility filter, scoring and environmental measures.

Rules are matched once per distinct event name (a few dozen rows) and joined
to the facts on ``event_key``; every measure is then one projection of native
expressions. The only shuffle-sized inputs are the performances; the
dimensions are small tables that adaptive execution broadcasts once measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.functions.measures import (
    altitude_adjusted,
    duration_class,
    is_plausible,
    power_score,
    rule_table_for,
    temperature_impact,
)
from altimark.functions.rules import bounds_frame, coefficients_frame
from altimark.functions.text import strip
from altimark.operators.keys import assign_keys
from altimark.operators.matching import first_rule_match

FACT_COLUMNS = [
    "performance_id", "athlete_key", "event_key", "venue_key", "date_key", "weather_key", "gender",
    "result_value", "rank_position", "wind_reading", "performance_score", "altitude_adjusted_result",
    "temperature_impact_factor", "has_wind_data", "data_quality_score", "data_source", "load_batch_id",
]
BOUND_COLS = ["min_time", "max_time", "min_distance", "max_distance"]
COEF_COLS = ["coef_a", "coef_b", "coef_c"]


def _rules_by_event(events: DataFrame, rules: DataFrame, value_cols: list[str], prefix: str) -> DataFrame:
    """Per event_key, the chosen rule of each gender table, as ``{prefix}_{table}_{col}`` columns."""
    names = events.select("event_key", strip("event_name").alias("_rule_name"))
    chosen = first_rule_match(names, rules, name="_rule_name")
    wide = chosen.groupBy("_rule_name").pivot("rule_table", ["M", "F"]).agg(
        *[F.first(c).alias(c) for c in value_cols]
    )
    renamed = wide.select(
        "_rule_name",
        *[F.col(f"{t}_{c}").alias(f"{prefix}_{t}_{c}") for t in ("M", "F") for c in value_cols],
    )
    return names.join(renamed, "_rule_name", "left").drop("_rule_name")


def event_rules(events: DataFrame, bounds: DataFrame | None = None, coefficients: DataFrame | None = None) -> DataFrame:
    """Plausibility bounds and scoring coefficients of both gender tables for each event."""
    spark = events.sparkSession
    b = _rules_by_event(events, bounds if bounds is not None else bounds_frame(spark),
                        BOUND_COLS + ["rule_order"], "b")
    c = _rules_by_event(events, coefficients if coefficients is not None else coefficients_frame(spark),
                        COEF_COLS, "c")
    return b.join(c, "event_key")


def without_half_marathons(performances: DataFrame, events: DataFrame) -> DataFrame:
    half = events.where(F.col("event_name").ilike("%half marathon%")).select("event_key")
    return performances.where(F.col("result_value").isNotNull()).join(half, "event_key", "left_anti")


def star_rows(performances: DataFrame, events: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Performances joined to the five dimensions (venue inner, the others left).

    Half-marathon events and rows without a mark are removed first.
    """
    return (
        without_half_marathons(performances, events).join(dims["dim_venue"].select("venue_key", F.col("venue_name").alias("venue_label"), "altitude"),
                  "venue_key", "inner")
        .join(dims["dim_athlete"].select("athlete_key", "gender"), "athlete_key", "left")
        .join(dims["dim_event"].select("event_key", "event_name", "event_group", "measurement_unit"),
              "event_key", "left")
        .join(dims["dim_weather"].select("weather_key", "temperature"), "weather_key", "left")
        .join(dims["dim_date"].select("date_key", F.col("full_date").alias("competition_date")),
              "competition_date", "left")
    )


def with_rules(star: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the gender's bounds and coefficients and the plausibility verdict."""
    df = star.join(rules, "event_key", "left")
    table = rule_table_for("gender")

    def pick(prefix: str, c: str):
        return F.when(table == "M", F.col(f"{prefix}_M_{c}")).otherwise(F.col(f"{prefix}_F_{c}"))

    coef = F.col("gender")
    df = df.select(
        *star.columns,
        *[pick("b", c).alias(c) for c in BOUND_COLS],
        pick("b", "rule_order").isNotNull().alias("_has_bounds"),
        *[F.when(coef == "M", F.col(f"c_M_{c}")).when(coef == "F", F.col(f"c_F_{c}")).alias(c) for c in COEF_COLS],
    )
    r = F.col("result_value").cast("double")
    return df.withColumn(
        "is_plausible",
        is_plausible(r, "event_name", "measurement_unit", "_has_bounds", *BOUND_COLS),
    )


def measured(df: DataFrame) -> DataFrame:
    """Score, sea-level-equivalent mark and temperature factor, stored at 3 decimals."""
    r = F.col("result_value").cast("double")
    return df.select(
        "*",
        power_score(r, "event_name", "measurement_unit", "gender", *COEF_COLS)
        .try_cast("decimal(10,3)").alias("performance_score"),
        altitude_adjusted(r, F.col("altitude").cast("double"), "event_group")
        .try_cast("decimal(10,3)").alias("altitude_adjusted_result"),
        temperature_impact(F.col("temperature").cast("double"), "event_group")
        .try_cast("decimal(5,3)").alias("temperature_impact_factor"),
        duration_class("event_group").alias("duration_class"),
    )


def scored_star(performances: DataFrame, events: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Star rows with rules and plausibility verdict (before the filter)."""
    # One row per event: stored so the star plan reads it instead of re-deriving the rule match.
    return with_rules(star_rows(performances, events, dims), event_rules(dims["dim_event"]).checkpoint())


def fact_rows(scored: DataFrame) -> DataFrame:
    """Plausible, fully keyed rows of a scored star with their measures, still without an id of their own."""
    return measured(scored.where(F.col("is_plausible"))).where(
        F.col("athlete_key").isNotNull() & F.col("event_key").isNotNull()
        & F.col("venue_key").isNotNull() & F.col("date_key").isNotNull()
    ).select(
        "line_no", "performance_key", "athlete_key", "event_key", "venue_key", "date_key", "weather_key", "gender",
        "result_value", F.col("position_finish").alias("rank_position"), "wind_reading",
        "performance_score", "altitude_adjusted_result", "temperature_impact_factor",
        F.col("wind_reading").isNotNull().alias("has_wind_data"),
        F.lit(8).alias("data_quality_score"), "data_source", F.lit(1).alias("load_batch_id"),
    )


def build_fact(scored: DataFrame) -> DataFrame:
    """The fact table from a stored scored star (see ``scored_star``), numbered by line."""
    return assign_keys(fact_rows(scored), "performance_id", ["line_no"]).select(*FACT_COLUMNS, "line_no")
