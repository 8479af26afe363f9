"""Entry points: one function per job or report, each taking ``(spark, source_dir)``.

``source_dir`` holds the three raw tables (``meet_results``,
``gazetteer`` and ``temperature_readings``, as Parquet). Jobs that need
the warehouse open its newest completed load for that folder, building it
first if there is none; those that need the star or a few tables before it build only
these then. ``build_warehouse`` always runs a fresh full load.
Standalone jobs (mark parsing, event and venue standardisation, name keys,
unit check, coverage lists) read the raw tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.plans import activity, analytics, clean, conditions, incremental, reconcile, reports, run_report, spellings, validation
from altimark.plans import warehouse as wh_plan
from altimark.plans.clean import CLEAN_RESULTS_COLUMNS
from altimark.plans.warehouse import dims_of, open_star, open_tables, open_warehouse, read_sources
from altimark.sources.append import GrowingTable
from altimark.sources.catalog import layer_catalog as listing
from altimark.sources.catalog import register_layers
from altimark.sources.store import CODE_VERSION, Warehouse, new_run, scratch_path, source_state, warehouse_root
from altimark.streaming.results import fact_load_stream, run_clean_results_stream

PERFORMANCE_COLUMNS = reconcile.PERFORMANCE_COLUMNS


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_warehouse(spark, source_dir)


def _table(spark: SparkSession, source_dir: str, layer: str, name: str) -> DataFrame:
    """One table of the load; without a completed load, only what it is made from is built."""
    return open_tables(spark, source_dir, name).table(layer, name)


def _fact(w: Warehouse) -> DataFrame:
    return w.table("dwh", "fact_performance")


# Loads and layers

def stage_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three staging tables."""
    w = _wh(spark, source_dir)
    return wh_plan.table_counts(w).where(F.col("table_name").isin("raw_results", "raw_cities", "raw_temperature")).select(
        "table_name", "records"
    )


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a fresh full load and report the row count of every table written."""
    return wh_plan.table_counts(wh_plan.build_warehouse(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = wh_plan.table_counts(_wh(spark, source_dir))
    return counts.select(F.concat_ws(".", "layer", "table_name").alias("table_name"), "records")


def clean_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "staging", "clean_results").select(*CLEAN_RESULTS_COLUMNS)


def clean_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "staging", "clean_cities").drop("geonameid")


def clean_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "staging", "clean_temperature")


def reconcile_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "reconciled", "athletes")


def reconcile_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "reconciled", "events")


def reconcile_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "reconciled", "venues").select(*reconcile.VENUE_COLUMNS)


def reconcile_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "reconciled", "weather_conditions")


def reconcile_performances(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "reconciled", "performances").select(*PERFORMANCE_COLUMNS)


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(open_star(spark, source_dir)).drop("line_no")


def dim_date(spark, source_dir):
    return _table(spark, source_dir, "dwh", "dim_date")


def dim_athlete(spark, source_dir):
    return _table(spark, source_dir, "dwh", "dim_athlete")


def dim_event(spark, source_dir):
    return _table(spark, source_dir, "dwh", "dim_event")


def dim_venue(spark, source_dir):
    return _table(spark, source_dir, "dwh", "dim_venue")


def dim_weather(spark, source_dir):
    return _table(spark, source_dir, "dwh", "dim_weather")


def append_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored performances after appending this load's performances as a new batch.

    Each call starts from the table as the load wrote it; no stored row is copied.
    """
    w = open_tables(spark, source_dir, "performances")
    table = GrowingTable(spark, w.table_path("reconciled", "performances"), scratch_path(spark, "appended_performances"))
    return table.append(w.table("reconciled", "performances").select(*PERFORMANCE_COLUMNS)).select(*PERFORMANCE_COLUMNS)


def layer_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the newest load's layers as catalog databases and list them."""
    register_layers(_wh(spark, source_dir))
    return listing(spark)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every declared constraint, as counted when the tables were checked."""
    return open_star(spark, source_dir, *validation.TABLE_LAYER).table("work", "constraints")


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the folder's incremental fact table up to date with its result lines, and return it with names.

    Lines taken in by an earlier call are not read again. New gazetteer or temperature files start a new table.
    """
    fixed = source_state(spark, [wh_plan.source_path(source_dir, t) for t in (wh_plan.GAZETTEER_TABLE, wh_plan.TEMPERATURE_TABLE)])
    store = incremental.FactStore(spark, f"{warehouse_root(spark, source_dir)}/increments/{CODE_VERSION}-{fixed}")
    src = read_sources(spark, source_dir)
    static = wh_plan.stage_static_sources(new_run(spark, f"{store.root}/static"), src)
    incremental.load_by_parts(store, src["results"], static["clean_cities"], static["clean_temperature"])
    return incremental.named_facts(store)


# Reports over the star

def environmental_impact(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.environmental_impact(_fact(w), d["dim_venue"], d["dim_weather"], d["dim_event"])


def country_rollup(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.country_rollup(_fact(w), d["dim_venue"], d["dim_athlete"], d["dim_event"])


def approx_country_rollup(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.approx_country_rollup(_fact(w), d["dim_venue"], d["dim_athlete"], d["dim_event"])


def temporal_drilldown(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.temporal_drilldown(_fact(w), d["dim_date"], d["dim_event"], d["dim_weather"])


def venue_pivot(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.venue_pivot(_fact(w), d["dim_venue"], d["dim_event"])


def top_performers(spark, source_dir):
    w = open_star(spark, source_dir)
    return analytics.top_performers(_fact(w), dims_of(w))


def optimal_conditions(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.optimal_conditions(_fact(w), d["dim_event"], d["dim_venue"], d["dim_weather"])


def kpi_summary(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.kpi_summary(_fact(w), d["dim_venue"], d["dim_event"], d["dim_weather"])


def integrated_sample(spark, source_dir):
    w = open_star(spark, source_dir)
    return analytics.integrated_sample(_fact(w), dims_of(w))


def adjusted_event_leaders(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.adjusted_event_leaders(_fact(w), d["dim_event"], d["dim_athlete"], d["dim_venue"])


def altitude_effect_by_event(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.altitude_effect_by_event(_fact(w), d["dim_event"], d["dim_venue"])


def record_progression(spark, source_dir):
    w = open_star(spark, source_dir)
    return analytics.record_progression(_fact(w), dims_of(w))


def nearest_weather_city(spark, source_dir):
    w = open_tables(spark, source_dir, "venues", "clean_temperature", "clean_cities")
    return conditions.nearest_weather_city(
        w.table("reconciled", "venues"), w.table("staging", "clean_temperature"), w.table("staging", "clean_cities")
    )


def competition_day_weather(spark, source_dir):
    src = read_sources(spark, source_dir)
    converted = clean.unit_check(clean.monthly_means(src["temperatures"])).first()["converted"]
    return conditions.competition_day_weather(
        clean.clean_results(src["results"]), nearest_weather_city(spark, source_dir), src["temperatures"], bool(converted))


def hierarchy_totals(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return analytics.hierarchy_totals(_fact(w), d["dim_venue"], d["dim_date"])


def active_athletes(spark, source_dir):
    """Active athletes by event group and month, from the monthly summaries that the load stored."""
    return activity.active_athletes(_wh(spark, source_dir).table("work", "monthly_athletes"))


def _with_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    w = open_star(spark, source_dir)
    return conditions.with_conditions(_fact(w), dims_of(w), nearest_weather_city(spark, source_dir))


def specialization_conditions(spark, source_dir):
    return conditions.specialization_conditions(_with_conditions(spark, source_dir))


def environment_effect_model(spark, source_dir):
    return conditions.environment_effect_model(_with_conditions(spark, source_dir))


def weather_coverage(spark, source_dir):
    w = _wh(spark, source_dir)
    return analytics.weather_coverage(
        w.table("staging", "raw_results"), w.table("staging", "raw_temperature"),
        w.table("staging", "clean_temperature"),
    )


# Validation

def layer_completeness(spark, source_dir):
    w = open_star(spark, source_dir, "clean_results", "performances")
    return validation.layer_completeness(
        w.table("staging", "clean_results"), w.table("reconciled", "performances"), _fact(w)
    )


def orphan_check(spark, source_dir):
    w = open_star(spark, source_dir)
    d = dims_of(w)
    return validation.orphan_check(_fact(w), d["dim_athlete"], d["dim_event"], d["dim_venue"])


def measure_validity(spark, source_dir):
    return validation.measure_validity(_fact(open_star(spark, source_dir)))


def score_distribution(spark, source_dir):
    w = open_star(spark, source_dir)
    return validation.score_distribution(_fact(w), w.table("dwh", "dim_event"))


def layer_row_counts(spark, source_dir):
    w = _wh(spark, source_dir)
    return validation.layer_row_counts(w.table("staging", "raw_results"), w.table("reconciled", "performances"), _fact(w))


def health_check(spark, source_dir):
    return validation.health_check(_fact(open_star(spark, source_dir)))


# Load diagnostics

def profile_sources(spark, source_dir):
    w = _wh(spark, source_dir)
    return reports.profile_sources(
        w.table("staging", "raw_results"), w.table("staging", "raw_cities"),
        w.table("staging", "raw_temperature"), w.table("reconciled", "weather_conditions"),
    )


def match_rates(spark, source_dir):
    return _wh(spark, source_dir).table("work", "match_rates")


def attrition_report(spark, source_dir):
    return _wh(spark, source_dir).table("work", "removed_rows")


def load_run_report(spark, source_dir):
    """Match rates and removed rows that the newest load counted and stored."""
    return run_report.load_run_report(_wh(spark, source_dir))


def outlier_report(spark, source_dir):
    scored = _wh(spark, source_dir).table("work", "scored_performances")
    return reports.outlier_report(scored.where(~F.col("is_plausible")))


def fact_summary(spark, source_dir):
    return reports.fact_summary(_fact(open_star(spark, source_dir)))


def grain_duplicates(spark, source_dir):
    return reports.grain_duplicates(reconcile.keyed_rows(_wh(spark, source_dir).table("work", "linked_lines")))


def athlete_spelling_loss(spark, source_dir):
    lines = clean.clean_results(read_sources(spark, source_dir)["results"])
    return reports.athlete_spelling_loss(lines, _table(spark, source_dir, "reconciled", "athletes"))


def score_linear(spark, source_dir):
    w = open_star(spark, source_dir)
    return reports.score_linear(_fact(w), w.table("dwh", "dim_event"))


def score_results(spark, source_dir):
    return reports.score_results(_table(spark, source_dir, "staging", "clean_results"))


def fuzzy_weather_match(spark, source_dir):
    """The weather row that the load chose for each venue city and month."""
    return _table(spark, source_dir, "work", "weather_matches")


def missing_weather_cities(spark, source_dir):
    src = read_sources(spark, source_dir)
    return reports.missing_weather_report(src["results"], clean.clean_temperatures(src["temperatures"]))


# Standalone jobs on the raw tables

def parse_marks(spark, source_dir):
    return reports.parse_marks(read_sources(spark, source_dir)["results"])


def standardize_events(spark, source_dir):
    return reports.standardize_events(read_sources(spark, source_dir)["results"])


def parse_venues(spark, source_dir):
    return reports.parse_venues(read_sources(spark, source_dir)["results"])


def athlete_name_keys(spark, source_dir):
    return reports.athlete_name_keys(read_sources(spark, source_dir)["results"])


def learned_mark_limits(spark, source_dir):
    return reports.learned_mark_limits(clean.clean_results(read_sources(spark, source_dir)["results"]))


def link_athlete_spellings(spark, source_dir):
    lines = read_sources(spark, source_dir)["results"]
    return spellings.link_athlete_spellings(clean.clean_results(lines), lines)


def temperature_unit_check(spark, source_dir):
    return clean.unit_check(clean.monthly_means(read_sources(spark, source_dir)["temperatures"]))


# Streams

def stream_clean_results(spark, source_dir):
    """Clean the result lines through the streaming job into a new clean results table."""
    base = scratch_path(spark, "stream_clean_results")
    return run_clean_results_stream(spark, wh_plan.source_path(source_dir, wh_plan.RESULTS_TABLE),
                                    f"{base}/clean_results", f"{base}/checkpoint")


def stream_fact_load(spark, source_dir):
    """Feed the result lines through the streaming fact load and return the fact table it keeps."""
    base = scratch_path(spark, "stream_fact_load")
    src = read_sources(spark, source_dir)
    fact_load_stream(
        spark, wh_plan.source_path(source_dir, wh_plan.RESULTS_TABLE), f"{base}/store", f"{base}/checkpoint",
        src["gazetteer"], src["temperatures"],
    ).awaitTermination()
    return incremental.FactStore(spark, f"{base}/store").facts().drop("line_no")
