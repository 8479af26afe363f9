"""Analytical reports over the star schema: slices, roll-ups, drill-downs, pivots and rankings.

Each report takes the fact table and the dimensions it needs and returns a
DataFrame. Aggregations are combined on the map side; rankings use
``row_number`` with a per-group limit, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle. Means are rounded to fixed decimals
and descending sorts put NULL means first; ties are broken by the group keys
so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ELITE_SCORE = 1000


def _round(c: Column, digits: int, dtype: str) -> Column:
    return F.round(c, digits).cast(dtype)


def _mean1(c: str | Column) -> Column:
    return _round(F.avg(c), 1, "decimal(11,1)")


def environmental_impact(fact: DataFrame, dim_venue: DataFrame, dim_weather: DataFrame, dim_event: DataFrame,
                         min_group: int = 20, top: int = 15) -> DataFrame:
    """Best altitude x temperature x event-category groups by mean score."""
    star = (
        fact.join(dim_venue.select("venue_key", "altitude_category"), "venue_key")
        .join(dim_weather.select("weather_key", "temperature_category"), "weather_key")
        .join(dim_event.select("event_key", "event_category"), "event_key")
        .where(F.col("altitude_category").isNotNull() & F.col("temperature_category").isNotNull())
    )
    keys = ["altitude_category", "temperature_category", "event_category"]
    agg = star.groupBy(*keys).agg(
        F.count("*").alias("performances"),
        _mean1("performance_score").alias("avg_performance_score"),
        _round(F.avg("temperature_impact_factor"), 3, "decimal(9,3)").alias("avg_temp_impact"),
        _round(F.avg(F.col("altitude_adjusted_result") - F.col("result_value")), 3, "decimal(11,3)")
        .alias("avg_altitude_adjustment"),
    )
    return agg.where(F.col("performances") >= min_group).orderBy(
        F.col("avg_performance_score").desc_nulls_first(), *keys
    ).limit(top)


def _country_groups(fact: DataFrame, dim_venue: DataFrame, dim_athlete: DataFrame, dim_event: DataFrame) -> DataFrame:
    return (
        fact.join(dim_venue.select("venue_key", "country_code", "altitude"), "venue_key")
        .join(dim_athlete.select("athlete_key"), "athlete_key")
        .join(dim_event.select("event_key"), "event_key")
        .where(F.col("country_code").isNotNull() & (F.col("country_code") != "Unknown"))
    )


def _country_common() -> list[Column]:
    return [
        F.count("*").alias("total_performances"),
        _mean1("performance_score").alias("avg_performance_score"),
        F.count_if(F.col("performance_score") > ELITE_SCORE).alias("elite_performances"),
        _round(F.avg("altitude"), 0, "decimal(11,0)").alias("avg_altitude"),
    ]


COUNTRY_COLUMNS = ["country_code", "total_performances", "unique_athletes", "events_covered",
                   "avg_performance_score", "elite_performances", "avg_altitude"]


def country_rollup(fact, dim_venue, dim_athlete, dim_event, min_group: int = 100, top: int = 20) -> DataFrame:
    """Roll-up to the venue's country with exact distinct athletes and events."""
    agg = _country_groups(fact, dim_venue, dim_athlete, dim_event).groupBy("country_code").agg(
        *_country_common(),
        F.count_distinct("athlete_key").alias("unique_athletes"),
        F.count_distinct("event_key").alias("events_covered"),
    )
    return agg.where(F.col("total_performances") >= min_group).orderBy(
        F.col("avg_performance_score").desc_nulls_first(), "country_code"
    ).limit(top).select(*COUNTRY_COLUMNS)


def approx_country_rollup(fact, dim_venue, dim_athlete, dim_event, min_group: int = 100, top: int = 20,
                          rsd: float = 0.005) -> DataFrame:
    """Same roll-up with HyperLogLog++ distinct counts: fixed memory per group, no distinct shuffle."""
    agg = _country_groups(fact, dim_venue, dim_athlete, dim_event).groupBy("country_code").agg(
        *_country_common(),
        F.approx_count_distinct("athlete_key", rsd).alias("unique_athletes"),
        F.approx_count_distinct("event_key", rsd).alias("events_covered"),
    )
    return agg.where(F.col("total_performances") >= min_group).orderBy(
        F.col("avg_performance_score").desc_nulls_first(), "country_code"
    ).limit(top).select(*COUNTRY_COLUMNS)


def temporal_drilldown(fact, dim_date, dim_event, dim_weather, from_year: int = 2010, min_group: int = 50) -> DataFrame:
    """Decade x season x event category from ``from_year`` on."""
    star = (
        fact.join(dim_date.select("date_key", "year", "decade", "season"), "date_key")
        .join(dim_event.select("event_key", "event_category"), "event_key")
        .join(dim_weather.select("weather_key"), "weather_key")
        .where(F.col("year") >= from_year)
    )
    agg = star.groupBy("decade", "season", "event_category").agg(
        F.count("*").alias("performances"),
        _mean1("performance_score").alias("avg_score"),
        _round(F.avg("temperature_impact_factor"), 3, "decimal(9,3)").alias("avg_temp_impact"),
        F.count_if(F.col("performance_score") > ELITE_SCORE).alias("elite_count"),
    )
    return agg.where(F.col("performances") >= min_group).orderBy(
        "decade", "event_category", F.col("avg_score").desc_nulls_first(), "season"
    )


PIVOT_GROUPS = [("Sprint", "sprint_avg"), ("Distance", "distance_avg"), ("Jumps", "jumps_avg"), ("Throws", "throws_avg")]


def venue_pivot(fact, dim_venue, dim_event, min_group: int = 50, min_groups: int = 2, top: int = 15) -> DataFrame:
    """Mean score per event group as columns, per venue; one aggregation pass also yields the totals."""
    star = (
        fact.join(dim_venue.select("venue_key", "venue_name", "country_code", "altitude_category"), "venue_key")
        .join(dim_event.select("event_key", "event_group"), "event_key")
        .where(F.col("venue_name") != "Unknown")
    )
    keys = ["venue_name", "country_code", "altitude_category"]
    agg = star.groupBy(*keys).agg(
        F.count("*").alias("total_performances"),
        *[_mean1(F.when(F.col("event_group") == g, F.col("performance_score"))).alias(name) for g, name in PIVOT_GROUPS],
        _mean1("performance_score").alias("overall_avg"),
        F.count_distinct("event_group").alias("_groups"),
    )
    return agg.where((F.col("total_performances") >= min_group) & (F.col("_groups") >= min_groups)).orderBy(
        F.col("overall_avg").desc_nulls_first(), "venue_name", "country_code", "altitude_category"
    ).limit(top).drop("_groups")


def _full_star(fact, dims) -> DataFrame:
    return (
        fact.join(dims["dim_athlete"].select("athlete_key", "athlete_name", "nationality_code"), "athlete_key")
        .join(dims["dim_event"].select("event_key", "event_name"), "event_key")
        .join(dims["dim_venue"].select("venue_key", "venue_name", "altitude",
                                       F.col("country_code").alias("venue_country")), "venue_key")
        .join(dims["dim_weather"].select("weather_key", "temperature"), "weather_key")
        .join(dims["dim_date"].select("date_key", "year"), "date_key")
    )


def top_performers(fact, dims, per_event: int = 3) -> DataFrame:
    """Three best elite performances per event name (an athlete may hold several places)."""
    star = _full_star(fact.where(F.col("performance_score") > ELITE_SCORE), dims)
    w = Window.partitionBy("event_name").orderBy(
        F.col("performance_score").desc_nulls_first(), "athlete_name", "year", "venue_name", "performance_id"
    )
    ranked = star.withColumn("rank_in_event", F.row_number().over(w)).where(F.col("rank_in_event") <= per_event)
    return ranked.select(
        "event_name", "athlete_name", "nationality_code", "performance_score", "venue_name", "altitude",
        "temperature", "year", F.col("rank_in_event").cast("int"),
    ).orderBy("event_name", "rank_in_event")


def record_progression(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every day's best mark that beat all earlier days, per event and gender.

    Results are first reduced to one row per day, so the running comparison sees at most
    one row per event, gender and date.
    """
    value = F.when(F.col("measurement_unit") == "seconds", F.col("result_value")).otherwise(-F.col("result_value"))
    days = (
        fact.select("athlete_key", "event_key", "venue_key", "date_key", "gender", "result_value")
        .join(dims["dim_event"].select("event_key", "event_name", "measurement_unit"), "event_key")
        .join(dims["dim_athlete"].select("athlete_key", "athlete_name"), "athlete_key")
        .join(dims["dim_venue"].select("venue_key", "venue_name"), "venue_key")
        .join(dims["dim_date"].select("date_key", "full_date"), "date_key")
        .groupBy("event_name", "gender", "full_date")
        .agg(F.min(F.struct(value.alias("order"), "athlete_name", "venue_name", "result_value")).alias("best"))
    )
    by_date = Window.partitionBy("event_name", "gender").orderBy("full_date")
    earlier = F.min("best.order").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    records = days.withColumn("earlier", earlier).where(
        F.col("earlier").isNull() | (F.col("best.order") < F.col("earlier"))
    )
    return records.select(
        "event_name", "gender", "full_date", "best.result_value", "best.athlete_name", "best.venue_name",
        F.lag("best.result_value").over(by_date).alias("previous_value"),
        F.datediff(F.lead("full_date").over(by_date), "full_date").alias("days_held"),
    )


def integrated_sample(fact, dims, low: int = 1000, high: int = 1350, top: int = 10) -> DataFrame:
    """Ten best fully joined performances scoring strictly between ``low`` and ``high``."""
    star = _full_star(fact.where((F.col("performance_score") > low) & (F.col("performance_score") < high)), dims)
    return star.orderBy(
        F.col("performance_score").desc_nulls_first(), "athlete_name", "event_name", "venue_name", "year",
        "result_value", "performance_id",
    ).limit(top).select(
        "athlete_name", "nationality_code", "event_name", "venue_name", "venue_country", "altitude",
        "temperature", "result_value", "performance_score", "year",
    )


def optimal_conditions(fact, dim_event, dim_venue, dim_weather, min_group: int = 100) -> DataFrame:
    """Altitude bands and temperature bands per event group, stacked."""
    fe = fact.join(dim_event.select("event_key", "event_group"), "event_key")
    alt = fe.join(dim_venue.select("venue_key", F.col("altitude_category").alias("optimal_value")), "venue_key")
    tmp = fe.join(dim_weather.select("weather_key", F.col("temperature_category").alias("optimal_value")), "weather_key")

    def summary(df: DataFrame, label: str) -> DataFrame:
        return df.where(F.col("optimal_value").isNotNull()).groupBy("event_group", "optimal_value").agg(
            F.count("*").alias("sample_size"), _mean1("performance_score").alias("avg_performance")
        ).where(F.col("sample_size") >= min_group).select(
            "event_group", F.lit(label).alias("condition_type"), "optimal_value", "sample_size", "avg_performance"
        )

    return summary(alt, "Optimal Altitude").unionByName(summary(tmp, "Optimal Temperature")).orderBy(
        "event_group", "condition_type", F.col("avg_performance").desc_nulls_first(), "optimal_value"
    )


def _best_label(df: DataFrame, label: str) -> DataFrame:
    means = df.groupBy(label).agg(F.avg("performance_score").alias("_m")).where(F.col("_m").isNotNull())
    return means.agg(F.min(F.struct((-F.col("_m")).alias("n"), F.col(label).alias("l"))).alias("_b")).select(
        F.col("_b.l").alias("metric_value")
    )


def kpi_summary(fact, dim_venue, dim_event, dim_weather) -> DataFrame:
    """Four headline indicators, one row each."""
    elite = fact.where(F.col("performance_score") > ELITE_SCORE).agg(
        F.count("*").cast("string").alias("metric_value")
    )
    sprint = _best_label(
        fact.join(dim_event.where(F.col("event_group") == "Sprint").select("event_key"), "event_key")
        .join(dim_venue.select("venue_key", "altitude_category"), "venue_key"),
        "altitude_category",
    )
    temp = _best_label(fact.join(dim_weather.select("weather_key", "temperature_category"), "weather_key"),
                       "temperature_category")
    countries = dim_venue.where(F.col("country_code") != "Unknown").agg(
        F.count_distinct("country_code").cast("string").alias("metric_value")
    )
    parts = [
        (elite, "Total Elite Performances", "Performances scoring > 1000 points"),
        (sprint, "Best Altitude for Sprints", "Optimal altitude category for sprint events"),
        (temp, "Best Temperature Range", "Optimal temperature for overall performance"),
        (countries, "Coverage Countries", "Number of countries with venue data"),
    ]
    out = None
    for df, name, insight in parts:
        row = df.select(
            F.lit("ANALYTICS SUMMARY").alias("report_section"), F.lit(name).alias("metric_name"),
            "metric_value", F.lit(insight).alias("insight"),
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("metric_name")


def adjusted_event_leaders(fact, dim_event, dim_athlete, dim_venue, per_event: int = 3) -> DataFrame:
    """Best sea-level-equivalent marks per event: lowest time or longest distance."""
    star = (
        fact.where(F.col("altitude_adjusted_result").isNotNull())
        .join(dim_event.select("event_key", "event_name", "measurement_unit"), "event_key")
        .join(dim_athlete.select("athlete_key", "athlete_name"), "athlete_key")
        .join(dim_venue.select("venue_key", "altitude"), "venue_key")
    )
    sort_value = F.when(F.col("measurement_unit") == "seconds", F.col("altitude_adjusted_result")).otherwise(
        -F.col("altitude_adjusted_result")
    )
    w = Window.partitionBy("event_name").orderBy(sort_value, "athlete_name", "result_value", "performance_id")
    ranked = star.withColumn("rank_in_event", F.row_number().over(w)).where(F.col("rank_in_event") <= per_event)
    return ranked.select(
        "event_name", F.col("rank_in_event").cast("int"), "athlete_name", "altitude", "result_value",
        "altitude_adjusted_result",
    ).orderBy("event_name", "rank_in_event")


def weather_coverage(raw_results: DataFrame, raw_temperature: DataFrame, clean_temperature: DataFrame,
                     top: int = 20) -> DataFrame:
    """Busiest venues and the cities with most raw and cleaned temperature rows."""
    def ranked(df: DataFrame, col: str, label: str) -> DataFrame:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(F.count("*").alias("records"))
        w = Window.orderBy(F.col("records").desc(), "name")
        return counts.orderBy(F.col("records").desc(), "name").limit(top).withColumn(
            "rank", F.row_number().over(w).cast("int")
        ).select(F.lit(label).alias("list"), "rank", "name", "records")

    return (
        ranked(raw_results, "venue", "venues")
        .unionByName(ranked(raw_temperature, "city", "raw_cities"))
        .unionByName(ranked(clean_temperature, "City", "clean_cities"))
    )


# DuckDB statement over the raw tables that states what ``weather_coverage`` returns.
WEATHER_COVERAGE_SQL = """
WITH monthly AS (
    SELECT city, country, month FROM temperature_readings
    WHERE avg_temperature IS NOT NULL AND year BETWEEN 1935 AND 2023
      AND city IS NOT NULL AND country IS NOT NULL AND month IS NOT NULL
    GROUP BY city, country, month
), counts AS (
    SELECT 'venues' AS list, venue AS name, count(*) AS records FROM meet_results
    WHERE venue IS NOT NULL GROUP BY venue
    UNION ALL
    SELECT 'raw_cities', city, count(*) FROM temperature_readings WHERE city IS NOT NULL GROUP BY city
    UNION ALL
    SELECT 'clean_cities', city, count(*) FROM monthly GROUP BY city
), ranked AS (
    SELECT list, name, records,
           row_number() OVER (PARTITION BY list ORDER BY records DESC, name) AS rank
    FROM counts
)
SELECT list, CAST(rank AS INTEGER) AS rank, name, CAST(records AS BIGINT) AS records
FROM ranked WHERE rank <= 20
"""


def altitude_effect_by_event(fact: DataFrame, dim_event: DataFrame, dim_venue: DataFrame,
                             min_group: int = 20) -> DataFrame:
    """Per event and altitude band: rows, mean score and mean sea-level correction of the mark.

    Reads the altitude effect per discipline rather than per category: a
    positive correction means marks set there are worth more at sea level.
    """
    star = (
        fact.join(dim_event.select("event_key", "event_name", "event_group"), "event_key")
        .join(dim_venue.select("venue_key", "altitude_category"), "venue_key")
        .where(F.col("altitude_category").isNotNull())
    )
    agg = star.groupBy("event_name", "event_group", "altitude_category").agg(
        F.count("*").alias("performances"),
        _mean1("performance_score").alias("avg_performance_score"),
        _round(F.avg(F.col("altitude_adjusted_result") - F.col("result_value")), 3, "decimal(11,3)")
        .alias("avg_altitude_adjustment"),
    )
    return agg.where(F.col("performances") >= min_group).orderBy("event_name", "altitude_category")


PLACE_LEVELS = {"all": [], "country": ["country_code"], "city": ["city_name"], "venue": ["venue_name"]}
TIME_LEVELS = {"all": [], "decade": ["decade"], "year": ["year"], "season": ["season"], "month": ["month_name"]}


def hierarchy_totals(fact: DataFrame, dim_venue: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Totals at every pair of levels of the place and time hierarchies, in one pass.

    Facts are first summed per athlete at the deepest levels, so the grouping sets multiply those
    few rows and athletes are still counted exactly. A null that is itself a value has a row of its own.
    """
    places, times = ([c for level in levels.values() for c in level] for levels in (PLACE_LEVELS, TIME_LEVELS))
    columns, score = [*places, *times], F.col("performance_score")
    rows = fact.join(dim_venue.select("venue_key", *places), "venue_key").join(dim_date.select("date_key", *times), "date_key")
    per_athlete = rows.groupBy(*columns, "athlete_key").agg(
        F.count("*").alias("n"), F.count_if(score > 1000).alias("elite"), F.sum(score).alias("scores"), F.count(score).alias("scored"))
    sets = [places[:i] + times[:j] for i in range(len(places) + 1) for j in range(len(times) + 1)]
    # A bit of the grouping id is set for each column that a level leaves out.
    left_out = F.bit_count(F.shiftright(F.grouping_id(), len(times))), F.bit_count(F.grouping_id().bitwiseAND((1 << len(times)) - 1))
    names = [F.array(*[F.lit(n) for n in reversed(levels)]) for levels in (PLACE_LEVELS, TIME_LEVELS)]
    totals = per_athlete.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        *[F.get(n, out.cast("int")).alias(name) for n, out, name in zip(names, left_out, ("place_level", "time_level"), strict=True)],
        F.sum("n").alias("performances"), F.count_distinct("athlete_key").alias("athletes"), F.sum("elite").alias("elite_performances"),
        F.round(F.try_divide(F.sum("scores"), F.sum("scored")), 1).cast("decimal(11,1)").alias("avg_performance_score"),
    )
    return totals.select("place_level", *places, "time_level", *times, "performances", "athletes", "elite_performances", "avg_performance_score")
