"""Star reports checked against plain pandas computations over the same stored tables."""
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from altimark import jobs
from altimark.plans import analytics, validation


@pytest.fixture(scope="module")
def star(spark, data_dir):
    w = jobs._wh(spark, os.path.join(data_dir, "sf0.001"))
    tables = {n: w.table("dwh", n) for n in ("fact_performance", "dim_venue", "dim_weather", "dim_event",
                                              "dim_athlete", "dim_date")}
    frames = {n: df.toPandas() for n, df in tables.items()}
    return tables, frames


def test_environmental_impact_by_hand(star):
    t, f = star
    got = analytics.environmental_impact(t["fact_performance"], t["dim_venue"], t["dim_weather"], t["dim_event"],
                                         min_group=1, top=10_000).toPandas()
    m = (f["fact_performance"].merge(f["dim_venue"], on="venue_key").merge(f["dim_weather"], on="weather_key")
         .merge(f["dim_event"], on="event_key"))
    m = m[m["altitude_category"].notna() & m["temperature_category"].notna()]
    m["score"] = m["performance_score"].map(lambda d: None if d is None else Decimal(d))
    keys = ["altitude_category", "temperature_category", "event_category"]
    want = {}
    for k, g in m.groupby(keys):
        scores = [s for s in g["score"] if s is not None]
        mean = sum(scores) / len(scores) if scores else None
        want[k] = (len(g), None if mean is None else mean.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    have = {tuple(r[k] for k in keys): (r["performances"], r["avg_performance_score"]) for _, r in got.iterrows()}
    assert have == want


def test_country_rollup_by_hand(star):
    t, f = star
    got = analytics.country_rollup(t["fact_performance"], t["dim_venue"], t["dim_athlete"], t["dim_event"],
                                   min_group=1, top=10_000).toPandas()
    m = f["fact_performance"].merge(f["dim_venue"], on="venue_key")
    m = m[m["country_code"].notna() & (m["country_code"] != "Unknown")]
    for _, r in got.iterrows():
        g = m[m["country_code"] == r["country_code"]]
        assert r["total_performances"] == len(g)
        assert r["unique_athletes"] == g["athlete_key"].nunique()
        assert r["events_covered"] == g["event_key"].nunique()
        assert r["elite_performances"] == int(g["performance_score"].map(lambda d: d is not None and d > 1000).sum())
    assert set(got["country_code"]) == set(m["country_code"])


def test_score_distribution_by_hand(star):
    t, f = star
    got = validation.score_distribution(t["fact_performance"], t["dim_event"]).toPandas()
    m = f["fact_performance"].merge(f["dim_event"], on="event_key")
    for _, r in got.iterrows():
        g = m[(m["event_category"] == r["event_category"]) & (m["measurement_unit"] == r["measurement_unit"])]
        scores = g["performance_score"].dropna().map(float)
        assert r["performances"] == len(g)
        if scores.empty:
            assert r["min_score"] is None and r["max_score"] is None
            continue
        assert float(r["min_score"]) == scores.min() and float(r["max_score"]) == scores.max()
        if len(scores) > 1:
            assert abs(float(r["score_variance"]) - scores.std(ddof=1)) <= 0.051


def test_top_performers_by_hand(star):
    t, f = star
    got = analytics.top_performers(t["fact_performance"], {k: t[k] for k in t if k.startswith("dim_")}).toPandas()
    m = (f["fact_performance"].merge(f["dim_athlete"], on="athlete_key").merge(f["dim_event"], on="event_key")
         .merge(f["dim_venue"], on="venue_key").merge(f["dim_weather"], on="weather_key")
         .merge(f["dim_date"], on="date_key"))
    m = m[m["performance_score"].map(lambda d: d is not None and d > 1000)]
    for event, g in m.groupby("event_name"):
        best = sorted(g["performance_score"], reverse=True)[:3]
        have = list(got[got["event_name"] == event].sort_values("rank_in_event")["performance_score"])
        assert have == best, event
