"""Jobs on the sample tables: invariants of the load and reference SQL where SQL states the result."""
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from altimark import jobs
from altimark.plans import analytics, clean

TABLES = ["meet_results", "gazetteer", "temperature_readings"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def duck(source, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def assert_same_rows(got, want):
    """Equal rows, doubles equal up to summation order (relative 1e-9)."""
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=repr), sorted(want, key=repr)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def test_clean_results_matches_sql(spark, source):
    assert rows(jobs.clean_results(spark, source)) == sorted(duck(source, clean.CLEAN_RESULTS_SQL))


def test_weather_coverage_matches_sql(spark, source):
    assert rows(jobs.weather_coverage(spark, source)) == sorted(duck(source, analytics.WEATHER_COVERAGE_SQL))


def test_load_invariants(spark, source):
    perf = jobs.reconcile_performances(spark, source)
    grain = ["athlete_key", "event_key", "venue_key", "weather_key", "competition_date"]
    assert perf.groupBy(*grain).count().where("count > 1").count() == 0
    assert {r["status"] for r in jobs.orphan_check(spark, source).collect()} == {"PASS"}
    assert jobs.constraint_audit(spark, source).where("violations > 0").count() == 0
    steps = jobs.attrition_report(spark, source).collect()
    for a, b in zip(steps, steps[1:]):
        if b["step"] != "athlete_dedup" and a["step"] != "athlete_dedup":
            assert a["after"] == b["before"], (a, b)
    fact_n = jobs.build_fact(spark, source).count()
    assert steps[-1]["after"] == fact_n
    clean_n = jobs.clean_results(spark, source).count()
    assert jobs.score_results(spark, source).count() == clean_n


def test_keys_are_dense(spark, source):
    for name, key in [("reconcile_athletes", "athlete_key"), ("reconcile_events", "event_key"),
                      ("reconcile_venues", "venue_key"), ("reconcile_weather", "weather_key"),
                      ("reconcile_performances", "performance_key"), ("build_fact", "performance_id")]:
        df = getattr(jobs, name)(spark, source)
        stats = df.agg(F.count("*").alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                       F.count_distinct(key).alias("d")).first()
        assert (stats["lo"], stats["hi"], stats["d"]) == (1, stats["n"], stats["n"]), name


def test_approx_rollup_close_to_exact(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    exact = {r["country_code"]: r for r in analytics.country_rollup(
        *[jobs._wh(spark, source).table(*t) for t in
          [("dwh", "fact_performance"), ("dwh", "dim_venue"), ("dwh", "dim_athlete"), ("dwh", "dim_event")]],
        min_group=1).collect()}
    approx = {r["country_code"]: r for r in analytics.approx_country_rollup(
        *[jobs._wh(spark, source).table(*t) for t in
          [("dwh", "fact_performance"), ("dwh", "dim_venue"), ("dwh", "dim_athlete"), ("dwh", "dim_event")]],
        min_group=1).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert a["total_performances"] == e["total_performances"]
        assert abs(a["unique_athletes"] - e["unique_athletes"]) <= 0.05 * e["unique_athletes"]
        assert abs(a["events_covered"] - e["events_covered"]) <= 0.05 * e["events_covered"]


def test_altitude_effect_covers_every_fact_row(spark, data_dir):
    w = jobs._wh(spark, os.path.join(data_dir, "sf0.001"))
    fact, ev, ven = w.table("dwh", "fact_performance"), w.table("dwh", "dim_event"), w.table("dwh", "dim_venue")
    groups = analytics.altitude_effect_by_event(fact, ev, ven, min_group=1)
    total = groups.agg(F.sum("performances")).first()[0]
    assert total == fact.join(ven.where(F.col("altitude_category").isNotNull()), "venue_key").count()


def test_clean_temperatures_match_sql(spark, source):
    got = [tuple(r) for r in jobs.clean_temperatures(spark, source).collect()]
    assert_same_rows(got, duck(source, clean.CLEAN_TEMPERATURES_SQL))


def test_unit_check_matches_sql(spark, source):
    got = [tuple(r) for r in jobs.temperature_unit_check(spark, source).collect()]
    assert_same_rows(got, duck(source, clean.TEMPERATURE_UNIT_CHECK_SQL))


def test_load_report_fits_the_stored_tables(spark, source):
    rows = {(r.report, r.step): r for r in jobs.load_run_report(spark, source).collect()}
    assert rows["removed", "fact_keys"].kept == jobs.build_fact(spark, source).count()
    assert rows["removed", "grain_dedup"].kept == jobs.reconcile_performances(spark, source).count()
    assert {k[1]: (r.kept, r.total) for k, r in rows.items() if k[0] == "match"} == {
        r.step: (r.matched, r.total) for r in jobs.match_rates(spark, source).collect()}
    for r in rows.values():
        assert r.pct is None if r.total == 0 else abs(float(r.pct) - 100 * r.kept / r.total) <= 0.0501


def test_venues_carry_the_matched_city(spark, source):
    got = jobs.reconcile_venues(spark, source)
    assert got.columns == ["venue_key", "venue_name", "venue_name_clean", "city_name", "country_name", "country_code", "latitude",
                           "longitude", "altitude", "altitude_category", "continent", "climate_zone", "population",
                           "data_quality_score", "geographic_source"]
    countries = {r.country_name.upper() for r in jobs.clean_cities(spark, source).where("country_name is not null").collect()}
    for r in got.collect():
        assert r.country_name in countries if r.latitude is not None else r.country_name == r.country_code.upper()
        assert (r.continent, r.population, r.geographic_source) == (None, None, "Comprehensive_Venue_Analysis")
