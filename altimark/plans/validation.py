"""Data-quality checks across the layers: completeness, orphans, measure ranges and constraints.

Every check is one aggregation pass per table (several metrics share the pass)
followed by a small union, never a collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from altimark.sources.store import Warehouse


def _rate(valid: Column, total: Column) -> Column:
    return F.round(F.try_divide(valid * 100.0, total), 1).cast("decimal(5,1)")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_completeness(clean_results: DataFrame, performances: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows, distinct athletes and distinct events per layer."""
    def summary(df: DataFrame, label: str, athlete: str, event: str) -> DataFrame:
        return df.agg(
            F.count("*").alias("total_records"),
            F.count_distinct(athlete).alias("unique_athletes"),
            F.count_distinct(event).alias("unique_events"),
        ).select(F.lit(label).alias("layer"), "total_records", "unique_athletes", "unique_events")

    return _stack([
        summary(clean_results, "Layer 1 (Staging)", "athlete_name", "event_clean"),
        summary(performances, "Layer 2 (Reconciled)", "athlete_key", "event_key"),
        summary(fact, "Layer 3 (Star Schema)", "athlete_key", "event_key"),
    ])


def orphan_check(fact: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame, dim_venue: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL or has no dimension row, per key."""
    def orphans(key: str, dim: DataFrame, label: str) -> DataFrame:
        missing = fact.select(key).join(dim.select(key), key, "left_anti")
        return missing.agg(F.count("*").alias("failed_records")).select(
            F.lit(label).alias("check_type"), "failed_records",
            F.when(F.col("failed_records") == 0, "PASS").otherwise("FAIL").alias("status"),
        )

    return _stack([
        orphans("athlete_key", dim_athlete, "Missing Athletes"),
        orphans("event_key", dim_event, "Missing Events"),
        orphans("venue_key", dim_venue, "Missing Venues"),
    ])


def measure_validity(fact: DataFrame) -> DataFrame:
    """Share of valid scores, valid marks and complete environmental measures, in one pass."""
    s, r = F.col("performance_score"), F.col("result_value")
    agg = fact.agg(
        F.count("*").alias("total_count"),
        F.count_if(s.between(200, 1400)).alias("v_scores"),
        F.count_if((r > 0) & (r < 50000)).alias("v_results"),
        F.count_if(F.col("altitude_adjusted_result").isNotNull() & F.col("temperature_impact_factor").isNotNull())
        .alias("v_env"),
    )
    long = agg.select(
        "total_count",
        F.explode(F.array(
            F.struct(F.lit("Valid Performance Scores").alias("metric"), F.col("v_scores").alias("valid_count")),
            F.struct(F.lit("Valid Result Values").alias("metric"), F.col("v_results").alias("valid_count")),
            F.struct(F.lit("Environmental Data Complete").alias("metric"), F.col("v_env").alias("valid_count")),
        )).alias("m"),
    )
    return long.select(
        "m.metric", "m.valid_count", "total_count", _rate(F.col("m.valid_count"), F.col("total_count")).alias("success_rate")
    )


def score_distribution(fact: DataFrame, dim_event: DataFrame) -> DataFrame:
    """Score statistics per event category and unit; ``score_variance`` is the sample standard deviation."""
    star = fact.join(dim_event.select("event_key", "event_category", "measurement_unit"), "event_key")
    return star.groupBy("event_category", "measurement_unit").agg(
        F.count("*").alias("performances"),
        F.min("performance_score").alias("min_score"),
        F.round(F.avg("performance_score"), 1).cast("decimal(11,1)").alias("avg_score"),
        F.max("performance_score").alias("max_score"),
        F.round(F.stddev_samp("performance_score"), 1).cast("decimal(11,1)").alias("score_variance"),
    ).orderBy("event_category", "measurement_unit")


def layer_row_counts(raw_results: DataFrame, performances: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [
        df.agg(F.count("*").alias("records")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "records")
        for df, layer, name in [
            (raw_results, "staging", "raw_world_athletics"),
            (performances, "reconciled", "performances"),
            (fact, "dwh", "fact_performance"),
        ]
    ]
    return _stack(parts).orderBy(F.col("records").desc(), "layer")


def health_check(fact: DataFrame, rows_excellent: int = 50000, athletes_excellent: int = 5000,
                 venues_excellent: int = 500, quality_excellent: float = 8.0) -> DataFrame:
    """Warehouse size and quality against fixed thresholds."""
    agg = fact.agg(
        F.count("*").alias("rows"),
        F.count_distinct("athlete_key").alias("athletes"),
        F.count_distinct("venue_key").alias("venues"),
        F.round(F.avg("data_quality_score"), 1).cast("decimal(11,1)").alias("quality"),
    )

    def grade(metric, value, rule) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("string").alias("value"), rule.alias("assessment"))

    def size(c: str, limit: int) -> Column:
        return F.when(F.col(c) > limit, "EXCELLENT").otherwise("GOOD")

    rows = agg.select(F.explode(F.array(
        grade("Total Performances", F.col("rows"), size("rows", rows_excellent)),
        grade("Unique Athletes", F.col("athletes"), size("athletes", athletes_excellent)),
        grade("Unique Venues", F.col("venues"), size("venues", venues_excellent)),
        grade("Average Data Quality", F.col("quality"),
              F.when(F.col("quality") >= quality_excellent, "EXCELLENT").otherwise("NEEDS IMPROVEMENT")),
    )).alias("g"))
    return rows.select(F.lit("DATA QUALITY SUMMARY").alias("summary_type"), "g.metric", "g.value", "g.assessment")


# Declared constraints of the reconciled and dwh tables.
PRIMARY_KEYS = {
    "athletes": "athlete_key", "events": "event_key", "venues": "venue_key",
    "weather_conditions": "weather_key", "performances": "performance_key",
    "dim_date": "date_key", "dim_venue": "venue_key", "dim_event": "event_key",
    "dim_athlete": "athlete_key", "dim_weather": "weather_key", "fact_performance": "performance_id",
}
NOT_NULL = {"athletes": ["athlete_name"], "events": ["event_name"], "venues": ["venue_name"]}
FOREIGN_KEYS = {
    "performances": [("athlete_key", "athletes"), ("event_key", "events"), ("venue_key", "venues"),
                     ("weather_key", "weather_conditions")],
    "fact_performance": [("athlete_key", "dim_athlete"), ("event_key", "dim_event"), ("venue_key", "dim_venue"),
                         ("date_key", "dim_date"), ("weather_key", "dim_weather")],
}
# Declared maximum lengths of text columns.
STRING_LENGTHS = {
    "athletes": {"athlete_name": 100, "athlete_name_clean": 100, "nationality": 50, "nationality_standardized": 50,
                 "nationality_code": 3, "gender": 1, "birth_decade": 10, "specialization": 30, "source_system": 50},
    "events": {"event_name": 50, "event_name_standardized": 50, "event_category": 20, "event_group": 30,
               "measurement_unit": 20, "gender": 10},
    "venues": {"venue_name": 100, "venue_name_clean": 100, "city_name": 50, "country_name": 50, "country_code": 20,
               "altitude_category": 20, "continent": 30, "climate_zone": 30, "geographic_source": 50},
    "weather_conditions": {"venue_name": 100, "month_name": 20, "temperature_category": 20,
                           "season_category": 20, "weather_source": 50},
    "performances": {"position_finish": 50, "data_source": 50},
    "dim_date": {"season": 20, "competition_level": 30, "decade": 10, "month_name": 20},
    "dim_venue": {"venue_name": 100, "city_name": 50, "country_code": 3, "altitude_category": 20, "climate_zone": 50},
    "dim_event": {"event_name": 50, "event_category": 20, "event_group": 30, "measurement_unit": 20, "gender": 10},
    "dim_athlete": {"athlete_name": 100, "nationality": 50, "nationality_code": 3, "gender": 1},
    "dim_weather": {"venue_name": 50, "month_name": 20, "temperature_category": 20, "season_category": 20},
    "fact_performance": {"gender": 3, "rank_position": 10, "data_source": 100},
}
# Numbers that become null if they do not fit their declared type, with a column that is set whenever
# there was a number. Scores are left out: they are clamped, or null for events without a scoring table.
NUMBER_TYPES = {
    "venues": {"altitude": ("int", "latitude")},
    "weather_conditions": {"temperature": ("decimal(5,2)", "weather_key")},
    "fact_performance": {"altitude_adjusted_result": ("decimal(10,3)", "result_value"),
                         "temperature_impact_factor": ("decimal(5,3)", "result_value")},
}
TABLE_LAYER = {t: ("dwh" if t.startswith(("dim_", "fact_")) else "reconciled") for t in PRIMARY_KEYS}


def _table_checks(table: str, df: DataFrame) -> DataFrame:
    """Primary-key, not-null, length and number type violations of one table, in one pass."""
    checks: list[tuple[str, Column]] = []
    pk = PRIMARY_KEYS[table]
    checks.append((f"{table}.{pk} primary key",
                   F.count_if(F.col(pk).isNull()) + F.count(pk) - F.count_distinct(pk)))
    for c in NOT_NULL.get(table, []):
        checks.append((f"{table}.{c} not null", F.count_if(F.col(c).isNull())))
    for c, n in STRING_LENGTHS.get(table, {}).items():
        checks.append((f"{table}.{c} varchar({n})", F.count_if(F.length(c) > n)))
    for c, (kind, given) in NUMBER_TYPES.get(table, {}).items():
        checks.append((f"{table}.{c} fits {kind}", F.count_if(F.col(c).isNull() & F.col(given).isNotNull())))
    agg = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, e) in enumerate(checks)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violations"))
        for i, (name, _) in enumerate(checks)
    ])).alias("x")).select(F.lit(table).alias("table_name"), "x.constraint_name", "x.violations")


def _reference_checks(child: str, refs: list[tuple[str, str]], tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Keys of ``child`` that their entity table lacks, one count per reference."""
    parts = []
    for col, parent in refs:
        bad = tables[child].select(col).where(F.col(col).isNotNull()).join(
            tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(col)), col, "left_anti"
        )
        parts.append(bad.agg(F.count("*").alias("violations")).select(
            F.lit(child).alias("table_name"),
            F.lit(f"{child}.{col} references {parent}").alias("constraint_name"), "violations",
        ))
    return parts


def constraint_audit(wh: Warehouse, new: set[str] | None = None, present: set[str] | None = None) -> DataFrame | None:
    """One row per declared constraint of the reconciled and dwh tables with its violation count.

    For a run with some tables only, ``present`` names these, and ``new`` those to be checked; None if
    no constraint is declared for them.
    """
    present = set(TABLE_LAYER) | {"clean_results"} if present is None else present
    tables = {t: wh.table(layer, t) for t, layer in TABLE_LAYER.items() if t in present}
    checked = [t for t in tables if new is None or t in new]
    parts = [_table_checks(t, tables[t]) for t in checked]
    lines = next((t for t in ("clean_results", "result_lines") if t in present), None)
    if "performances" in checked and lines:
        # A value that does not fit its declared type is stored as null, so it is looked for in the cleaned lines.
        unfit = wh.table("staging" if lines == "clean_results" else "work", lines).where(
            F.col("wind_reading").isNotNull() & F.col("wind_reading").try_cast("decimal(4,2)").isNull()
        )
        lost = unfit.select("line_no").join(tables["performances"].select("line_no"), "line_no")
        parts.append(lost.agg(F.count("*").alias("violations")).select(
            F.lit("performances").alias("table_name"),
            F.lit("performances.wind_reading fits decimal(4,2)").alias("constraint_name"), "violations",
        ))
    for child, refs in FOREIGN_KEYS.items():
        if child in checked:
            parts += _reference_checks(child, [(col, parent) for col, parent in refs if parent in present], tables)
    return _stack(parts) if parts else None


class LoadFailed(RuntimeError):
    """A load broke a declared constraint."""


def enforce_constraints(wh: Warehouse, new: set[str] | None = None, present: set[str] | None = None) -> None:
    """Raise ``LoadFailed`` naming every violated constraint (collects only the violated rows).

    ``new`` and ``present`` limit this as in ``constraint_audit``. The counts stay with the run in the
    table ``constraints``, so a report of them need not read all tables a second time.
    """
    audit = constraint_audit(wh, new, present)
    if audit is None:
        return
    bad = wh.append(audit.coalesce(1), "work", "constraints").where(F.col("violations") > 0).collect()
    if bad:
        raise LoadFailed("; ".join(f"{r['constraint_name']}: {r['violations']}" for r in bad))
