"""Star reports and dimensions on eight invented results, with expected rows worked out by hand."""
import datetime as dt
from decimal import Decimal as D

import pytest

from altimark.functions.bands import month_season
from altimark.plans import analytics, dimensions, validation

FACT = ("performance_id long, athlete_key long, event_key long, venue_key long, date_key long, weather_key long, gender string, "
        "result_value decimal(10,3), performance_score decimal(10,3), altitude_adjusted_result decimal(10,3), "
        "temperature_impact_factor decimal(5,3), data_quality_score int")
# id, athlete, event, venue, date, weather, mark, score, adjusted mark, temperature factor
RESULTS = [
    (1, 1, 1, 1, 2, 1, "10.0", "1100", "10.0", "0.986"),
    (2, 2, 1, 1, 2, 1, "10.4", "900", "10.4", "0.986"),
    (3, 1, 1, 3, 2, 2, "10.1", "1300", None, "0.994"),
    (4, 1, 2, 1, 3, 2, "8.0", "1000", "8.0", "0.994"),
    (5, 2, 2, 3, 3, None, "50000", "150", "7.5", "1.0"),
    (6, 2, 1, 2, 2, 1, "11.0", "1200", "11.0", "0.986"),
    (7, 1, 1, 1, 1, 1, "10.2", "1050", "10.2", "0.986"),
    (8, 2, 2, 1, 3, 1, "7.9", None, "7.9", "0.986"),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(*r[:6], "M", *[v and D(v) for v in r[6:]], 8) for r in RESULTS]
    return spark.createDataFrame(rows, FACT).coalesce(2)


@pytest.fixture(scope="module")
def dims(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema).coalesce(1)

    return {
        "dim_athlete": table([(1, "ANN", "FR"), (2, "BEN", "BO")], "athlete_key long, athlete_name string, nationality_code string"),
        "dim_event": table(
            [(1, "100m", "Track", "Sprint", "seconds"), (2, "Long Jump", "Field", "Jumps", "meters")],
            "event_key long, event_name string, event_category string, event_group string, measurement_unit string"),
        "dim_venue": table(
            [(1, "Paris", "FR", 35, "Low"), (2, "Unknown", "Unknown", 0, None), (3, "La Paz", "BO", 3600, "High")],
            "venue_key long, venue_name string, country_code string, altitude int, altitude_category string"),
        "dim_weather": table([(1, 25.0, "Warm"), (2, 5.0, "Cold")], "weather_key long, temperature double, temperature_category string"),
        "dim_date": table(
            [(1, 2009, "2000s", "Outdoor"), (2, 2010, "2010s", "Outdoor"), (3, 2012, "2010s", "Indoor")],
            "date_key long, year int, decade string, season string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_drilldown_by_time(fact, dims):
    got = analytics.temporal_drilldown(fact, dims["dim_date"], dims["dim_event"], dims["dim_weather"], min_group=2)
    # Result 5 has no weather and result 7 is of 2009.
    assert rows(got) == [("2010s", "Indoor", "Field", 2, D("1000.0"), D("0.990"), 0), ("2010s", "Outdoor", "Track", 4, D("1125.0"), D("0.988"), 3)]
    larger = analytics.temporal_drilldown(fact, dims["dim_date"], dims["dim_event"], dims["dim_weather"], min_group=3)
    assert [r.performances for r in larger.collect()] == [4]


def test_pivot_of_venues(fact, dims):
    got = rows(analytics.venue_pivot(fact, dims["dim_venue"], dims["dim_event"], min_group=2))
    assert got == [
        ("Paris", "FR", "Low", 5, D("1016.7"), None, D("1000.0"), None, D("1012.5")),
        ("La Paz", "BO", "High", 2, D("1300.0"), None, D("150.0"), None, D("725.0")),
    ]
    assert rows(analytics.venue_pivot(fact, dims["dim_venue"], dims["dim_event"], min_group=3)) == got[:1]
    assert rows(analytics.venue_pivot(fact, dims["dim_venue"], dims["dim_event"], min_group=2, min_groups=3)) == []


def test_best_conditions(fact, dims):
    got = analytics.optimal_conditions(fact, dims["dim_event"], dims["dim_venue"], dims["dim_weather"], min_group=2)
    assert rows(got) == [
        ("Jumps", "Optimal Altitude", "Low", 2, D("1000.0")),
        ("Sprint", "Optimal Altitude", "Low", 3, D("1016.7")),
        ("Sprint", "Optimal Temperature", "Warm", 4, D("1062.5")),
    ]
    every = analytics.optimal_conditions(fact, dims["dim_event"], dims["dim_venue"], dims["dim_weather"], min_group=1)
    assert [r[2] for r in rows(every) if r[:2] == ("Sprint", "Optimal Altitude")] == ["High", "Low"]


def test_headline_figures(fact, dims):
    got = analytics.kpi_summary(fact, dims["dim_venue"], dims["dim_event"], dims["dim_weather"])
    assert [(r.metric_name, r.metric_value) for r in got.collect()] == [
        ("Best Altitude for Sprints", "High"), ("Best Temperature Range", "Cold"), ("Coverage Countries", "2"),
        ("Total Elite Performances", "4"),
    ]


def test_sample_of_joined_results(fact, dims):
    got = analytics.integrated_sample(fact, dims, top=3).collect()
    assert [(r.athlete_name, r.performance_score, r.venue_country) for r in got] == [
        ("ANN", 1300, "BO"), ("BEN", 1200, "Unknown"), ("ANN", 1100, "FR")]
    # Both bounds are left out.
    assert [r.performance_score for r in analytics.integrated_sample(fact, dims, low=1000, high=1100).collect()] == [1050]


def test_orphans_and_valid_measures(fact, dims):
    got = validation.orphan_check(fact, dims["dim_athlete"].where("athlete_key = 1"), dims["dim_event"], dims["dim_venue"].where("venue_key > 1"))
    assert rows(got) == [("Missing Athletes", 4, "FAIL"), ("Missing Events", 0, "PASS"), ("Missing Venues", 5, "FAIL")]
    assert rows(validation.measure_validity(fact)) == [
        ("Valid Performance Scores", 6, 8, D("75.0")), ("Valid Result Values", 7, 8, D("87.5")), ("Environmental Data Complete", 7, 8, D("87.5"))]


def test_counts_of_layers_and_health(fact):
    got = validation.layer_row_counts(fact.unionAll(fact), fact.limit(3), fact)
    assert [(r.layer, r.records) for r in got.collect()] == [("staging", 16), ("dwh", 8), ("reconciled", 3)]
    graded = validation.health_check(fact, rows_excellent=7, athletes_excellent=2, venues_excellent=2, quality_excellent=8.0)
    assert [tuple(r)[1:] for r in graded.collect()] == [
        ("Total Performances", "8", "EXCELLENT"), ("Unique Athletes", "2", "GOOD"), ("Unique Venues", "3", "EXCELLENT"),
        ("Average Data Quality", "8.0", "EXCELLENT")]
    assert validation.health_check(fact, quality_excellent=8.1).collect()[-1].assessment == "NEEDS IMPROVEMENT"


def test_dates_that_occur(spark):
    days = [dt.date(2019, 11, 1), dt.date(2020, 3, 31), dt.date(2020, 4, 1), dt.date(2020, 4, 1), None]
    got = dimensions.dim_date(spark.createDataFrame([(d,) for d in days], "competition_date date")).collect()
    assert sorted(r.date_key for r in got) == [1, 2, 3]
    assert {tuple(r)[1:] for r in got} == {
        (days[0], 2019, "Indoor", None, True, "2010s", "November", 4), (days[1], 2020, "Indoor", None, False, "2020s", "March", 1),
        (days[2], 2020, "Outdoor", None, False, "2020s", "April", 2)}


def test_published_dimensions(spark):
    events = spark.createDataFrame(
        [(1, "100m", "Track", "Sprint", 100, "seconds", None, True, "x"), (2, "Shot", "Field", "Throws", None, "meters", "F", True, "x")],
        "event_key long, event_name string, event_category string, event_group string, distance_meters int, "
        "measurement_unit string, gender string, is_outdoor_event boolean, extra string")
    assert [(r.event_key, r.gender) for r in dimensions.dim_event(events).collect()] == [(1, "Mixed"), (2, "F")]
    athletes = spark.createDataFrame([(7, "ANN", "France", "FR", "F", "x")],
        "athlete_key long, athlete_name string, nationality_standardized string, nationality_code string, gender string, extra string")
    assert rows(dimensions.dim_athlete(athletes)) == [(7, "ANN", "France", "FR", "F")]
    weather = spark.createDataFrame([(3, "ROME", "May", 20.5, "Moderate", "Spring", True, "source", 5)],
        "weather_key long, venue_name string, month_name string, temperature double, temperature_category string, "
        "season_category string, has_actual_data boolean, weather_source string, month int")
    assert rows(dimensions.dim_weather(weather)) == [(3, "ROME", "May", 20.5, "Moderate", "Spring", True)]


def test_seasons_of_months(spark):
    months = spark.createDataFrame([(m,) for m in [*range(1, 13), None]], "m int").coalesce(1)
    assert [r[0] for r in months.select(month_season("m")).collect()] == (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter", "Unknown"])
