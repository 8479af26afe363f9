"""Entity resolution: athletes, events, venues, weather and performances.

Expensive per-value work (parsing venues, classifying events, fuzzy city
matching) runs on distinct values only and is joined back. Lookups are
equi-joins against tables made unique on the lookup key first, so a lookup
never adds rows; adaptive execution broadcasts them when they are small and
splits skewed partitions (one venue may hold a large share of all lines)
when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altimark.functions.bands import climate_zone, month_name, month_season, temperature_band
from altimark.functions.events import (
    distance_meters,
    event_category,
    event_gender,
    event_group,
    is_multi_event,
    measurement_unit,
)
from altimark.functions.people import athlete_name_key, normalize_gender
from altimark.functions.rules import CLIMATE_ESTIMATES, estimates_frame
from altimark.functions.text import iso_date, strip, strip_field, title_case, title_key, titled_key
from altimark.functions.venues import (
    city_match_key,
    venue_city,
    venue_city_key,
    venue_country,
    weather_city_key,
)
from altimark.operators.dedup import keep_first, nulls_last
from altimark.operators.keys import assign_keys
from altimark.operators.matching import best_similar
from altimark.sources.store import stored

DEFAULT_VENUE_KEY = 1
FUZZY_THRESHOLD = 60.0

ATHLETE_COLUMNS = [
    "athlete_key", "athlete_name", "athlete_name_clean", "nationality", "nationality_standardized",
    "nationality_code", "gender", "birth_decade", "specialization", "data_quality_score", "source_system",
]
EVENT_COLUMNS = [
    "event_key", "event_name", "event_name_standardized", "event_category", "event_group",
    "distance_meters", "measurement_unit", "gender", "is_outdoor_event", "world_record",
]
VENUE_COLUMNS = [
    "venue_key", "venue_name", "venue_name_clean", "city_name", "country_name", "country_code", "latitude",
    "longitude", "altitude", "altitude_category", "continent", "climate_zone", "population",
    "data_quality_score", "geographic_source",
]
WEATHER_COLUMNS = [
    "weather_key", "venue_name", "month_name", "temperature", "temperature_category",
    "season_category", "has_actual_data", "weather_source",
]
PERFORMANCE_COLUMNS = [
    "performance_key", "athlete_key", "event_key", "venue_key", "weather_key", "competition_date",
    "result_value", "wind_reading", "position_finish", "data_source", "data_quality_score",
]


def result_lines(clean: DataFrame) -> DataFrame:
    """Cleaned results with the columns that entities and performances are made from."""
    return clean.select(
        "line_no", "athlete_name", "nationality", "gender", "event_clean", "venue_name", "competition_date",
        "result_numeric", "wind_reading", "pos", "data_source",
    )


def athlete_candidates(clean: DataFrame) -> DataFrame:
    """Distinct (name, nationality, gender) triples with their matching key."""
    return (
        clean.where(F.col("athlete_name").isNotNull())
        .select("athlete_name", "nationality", "gender", "data_source")
        .distinct()
        .withColumn("athlete_name_clean", athlete_name_key("athlete_name"))
    )


def athlete_survivors(candidates: DataFrame) -> DataFrame:
    """The candidate of each matching key with the lowest nationality, then name, then gender."""
    return keep_first(
        candidates, ["athlete_name_clean"],
        [*nulls_last("nationality"), *nulls_last("athlete_name"), *nulls_last("gender"), "data_source"],
    )


def describe_athletes(survivors: DataFrame) -> DataFrame:
    """Athletes with standardised attributes, without a key."""
    return survivors.select(
        title_case(strip("athlete_name")).alias("athlete_name"),
        "athlete_name_clean",
        F.lit(None).cast("string").alias("nationality"),
        title_case(strip("nationality")).alias("nationality_standardized"),
        F.substring(F.upper("nationality"), 1, 3).alias("nationality_code"),
        normalize_gender("gender").alias("gender"),
        F.lit("Unknown").alias("birth_decade"),
        F.lit("All-around").alias("specialization"),
        F.lit(8).alias("data_quality_score"),
        F.col("data_source").alias("source_system"),
    )


def reconcile_athletes(clean: DataFrame) -> DataFrame:
    """One athlete per matching key, with the attributes of its surviving spelling."""
    # Numbering reads them twice; unless stored, it would count them by the name key of every line.
    athletes = stored(describe_athletes(athlete_survivors(athlete_candidates(clean))), "athletes")
    return assign_keys(athletes, "athlete_key", ["athlete_name_clean"]).select(*ATHLETE_COLUMNS)


def classify_events(names: DataFrame, name_col: str = "event_name") -> DataFrame:
    """Group, category, unit, distance and gender of each event name."""
    grp = event_group(name_col)
    return names.select(
        "*",
        grp.alias("event_group"),
    ).select(
        "*",
        event_category("event_group").alias("event_category"),
        distance_meters(name_col).alias("distance_meters"),
        event_gender(name_col).alias("event_gender"),
    ).withColumn("measurement_unit", measurement_unit("event_category"))


def reconcile_events(clean: DataFrame) -> DataFrame:
    """One classified event per distinct standard name, multi-events excluded."""
    names = (
        clean.select(F.col("event_clean").alias("event_name"))
        .where(F.col("event_name").isNotNull())
        .distinct()
        .where(~is_multi_event("event_name"))
    )
    events = classify_events(names).select(
        "event_name",
        F.col("event_name").alias("event_name_standardized"),
        "event_category", "event_group", "distance_meters", "measurement_unit",
        F.col("event_gender").alias("gender"),
        F.lit(True).alias("is_outdoor_event"),
        F.lit(None).cast("decimal(10,3)").alias("world_record"),
    )
    return assign_keys(events, "event_key", ["event_name"]).select(*EVENT_COLUMNS)


def parse_venue_names(venues: DataFrame, venue_col: str = "venue_name") -> DataFrame:
    """City, two-letter country and alias-mapped city key of each venue string."""
    return venues.select(
        "*",
        venue_city(venue_col).alias("city_extracted"),
        venue_country(venue_col).alias("country_extracted"),
    ).withColumn("city_standardized", venue_city_key("city_extracted"))


def geocode(venues: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach gazetteer data: exact city and country first, else the lowest-id city of that name.

    Both tiers are plain left joins on tables made unique on their key, so the
    venue count never changes; the fallback only fills venues the first tier missed.
    """
    geo_cols = ["city_name", "country_name", "latitude", "longitude", "altitude", "altitude_category"]
    c = cities.select(
        F.upper(strip("city_name")).alias("_city"),
        F.upper(strip("country_name")).alias("_country"),
        "geonameid", *geo_cols,
    )
    exact = c.select("_city", "_country", F.struct(*geo_cols).alias("_exact"))
    fallback = keep_first(c.drop("_country"), ["_city"], ["geonameid"]).select(
        "_city", F.struct(*geo_cols).alias("_fallback")
    )
    v = venues.withColumn("_city", F.upper(strip("city_standardized"))).withColumn(
        "_country", F.upper(strip("country_extracted"))
    )
    joined = v.join(exact, ["_city", "_country"], "left").join(fallback, ["_city"], "left")
    geo = F.when(F.col("_exact.latitude").isNotNull(), F.col("_exact")).otherwise(F.col("_fallback"))
    return joined.withColumn("_geo", geo).select(
        *venues.columns, *[F.col(f"_geo.{g}").alias(f"geo_{g}") for g in geo_cols]
    )


def reconcile_venues(clean: DataFrame, cities: DataFrame) -> DataFrame:
    """One venue per distinct raw venue string, parsed and geocoded."""
    venues = clean.select("venue_name").where(F.col("venue_name").isNotNull()).distinct()
    located = geocode(parse_venue_names(venues), cities)
    lat = F.col("geo_latitude")
    alt = F.col("geo_altitude")
    out = located.select(
        "venue_name",
        title_case(strip("venue_name")).alias("venue_name_clean"),
        title_case(F.coalesce(F.col("geo_city_name"), F.col("city_standardized"))).alias("city_name"),
        F.upper(F.coalesce(F.col("geo_country_name"), F.col("country_extracted"))).alias("country_name"),
        F.col("country_extracted").alias("country_code"),
        lat.cast("decimal(9,6)").alias("latitude"),
        F.col("geo_longitude").cast("decimal(9,6)").alias("longitude"),
        F.round(alt).try_cast("int").alias("altitude"),
        F.col("geo_altitude_category").alias("altitude_category"),
        F.lit(None).cast("string").alias("continent"),
        climate_zone(lat).alias("climate_zone"),
        F.lit(None).cast("int").alias("population"),
        F.when(lat.isNotNull() & alt.isNotNull(), 9).when(lat.isNotNull(), 7).otherwise(5).alias("data_quality_score"),
        F.lit("Comprehensive_Venue_Analysis").alias("geographic_source"),
        F.col("city_extracted"),
    )
    return assign_keys(out, "venue_key", ["venue_name"]).select(*VENUE_COLUMNS, "city_extracted")


def tag_estimate_cities(venues: DataFrame, venue_col: str, estimates: list | None = None) -> DataFrame:
    """Tag each venue with the first estimate city whose substring it contains (case-sensitive)."""
    tag = None
    for sub, city, _, _ in estimates or CLIMATE_ESTIMATES:
        cond = F.col(venue_col).contains(sub)
        tag = F.when(cond, city) if tag is None else tag.when(cond, city)
    return venues.withColumn("city", tag)


def observed_weather(clean_temperature: DataFrame) -> DataFrame:
    rows = clean_temperature.where(
        F.col("City").isNotNull() & F.col("Month").isNotNull() & F.col("temperature_category").isNotNull()
    ).select(
        weather_city_key("City").alias("venue_name"),
        F.col("Month").alias("month"),
        F.col("AvgTemperature").alias("avg_temperature"),
        "temperature_category",
    ).distinct()
    return rows.select(
        "venue_name", "month", "avg_temperature", "temperature_category",
        F.lit(True).alias("has_actual_data"),
        F.lit("City_Temperature").alias("weather_source"),
    )


def missing_weather_cities(venues: DataFrame, observed: DataFrame, venue_col: str = "venue_name") -> DataFrame:
    """Estimate cities used by some venue that have no observed weather row."""
    tagged = tag_estimate_cities(venues.select(venue_col).where(F.col(venue_col).isNotNull()), venue_col)
    needed = tagged.select("city").where(F.col("city").isNotNull()).distinct()
    return needed.join(observed.select(F.col("venue_name").alias("city")).distinct(), "city", "left_anti")


def reconcile_weather(clean_temperature: DataFrame, venues: DataFrame) -> DataFrame:
    """Observed monthly weather per city plus twelve estimated months for missing athletics cities.

    ``venues`` holds the venue names of the results; names may repeat.
    """
    spark = venues.sparkSession
    observed = observed_weather(clean_temperature)
    missing = missing_weather_cities(venues.select("venue_name").distinct(), observed)
    est = estimates_frame(spark).join(missing, "city", "left_semi").select(
        F.col("city").alias("venue_name"),
        "month",
        F.col("temperature").alias("avg_temperature"),
        temperature_band("temperature").alias("temperature_category"),
        F.lit(False).alias("has_actual_data"),
        F.concat(F.lit("Athletics_Estimate_"), F.col("climate")).alias("weather_source"),
    )
    rows = observed.unionByName(est)
    weather = rows.select(
        "venue_name",
        F.coalesce(month_name("month"), F.lit("Unknown")).alias("month_name"),
        F.col("avg_temperature").try_cast("decimal(5,2)").alias("temperature"),
        "temperature_category",
        month_season("month").alias("season_category"),
        "has_actual_data", "weather_source", "month", "avg_temperature",
    )
    keyed = assign_keys(
        weather, "weather_key",
        # Rounded, because the last digits of a mean depend on the order of summation.
        ["venue_name", "month", F.round("avg_temperature", 6), "temperature_category"],
        leading=F.when(F.col("has_actual_data"), 0).otherwise(1),
    )
    return keyed.select(*WEATHER_COLUMNS)


def undated_candidates(clean: DataFrame) -> DataFrame:
    """Cleaned results with a mark, an athlete and a single event; the date is still text."""
    return clean.where(
        F.col("result_numeric").isNotNull() & F.col("athlete_name").isNotNull()
        & F.col("event_clean").isNotNull()
        & ~F.col("event_clean").ilike("%decathlon%") & ~F.col("event_clean").ilike("%heptathlon%")
    ).select(
        "line_no", "athlete_name", "event_clean", "venue_name", "result_numeric", "wind_reading", "pos",
        "data_source", "competition_date",
    )


def with_dates(lines: DataFrame) -> DataFrame:
    """Lines with their date read from its text, and its month."""
    return lines.withColumn("competition_date", iso_date("competition_date")).withColumn(
        "month_name", F.coalesce(month_name(F.month("competition_date")), F.lit("Unknown")))


def candidate_lines(clean: DataFrame) -> DataFrame:
    """Cleaned results that can become performances, with date and month."""
    return with_dates(undated_candidates(clean))


def venue_lookup(venues: DataFrame) -> DataFrame:
    """Venue key and city by title-cased venue name (the first venue of each name).

    First is the one that a full load numbers first (see ``assign_keys``), also where keys were
    given out in the order of arrival.
    """
    order = [F.xxhash64("venue_name"), "venue_name"]
    return keep_first(
        venues.select("venue_name_clean", "venue_key", "city_name", "venue_name"), ["venue_name_clean"], order
    ).drop("venue_name").withColumnRenamed("venue_name_clean", "_venue")


def line_venues(venues: DataFrame) -> DataFrame:
    """Venue key, city and weather match key by venue name as written, for every one of ``venues``."""
    names = venues.select("venue_name", F.col("venue_name_clean").alias("_venue"))
    return names.join(venue_lookup(venues), "_venue").select(
        "venue_name", "venue_key", "city_name", city_match_key("city_name").alias("city_key"))


def performance_candidates(clean: DataFrame, athletes: DataFrame, events: DataFrame, venues: DataFrame) -> DataFrame:
    """Cleaned results with their athlete, event and venue keys and weather match key.

    Athletes are looked up by the title-cased name of the survivor (other
    spellings of a merged athlete find no key), events by standard name,
    venues by title-cased venue (first venue per title-cased name). Dates are read
    last: where only lines with an athlete and an event are wanted, the others are gone by then.
    """
    athlete_lookup = keep_first(athletes.select("athlete_name", "athlete_key"), ["athlete_name"], ["athlete_key"])
    keyed = (
        undated_candidates(clean)
        .withColumn("_athlete", title_key(strip_field("athlete_name")))
        .join(athlete_lookup.select(titled_key("athlete_name").alias("_athlete"), "athlete_key"), "_athlete", "left")
        .join(events.select(F.col("event_name_standardized").alias("event_clean"), "event_key"), "event_clean", "left")
        .join(line_venues(venues), "venue_name", "left")
    )
    return (
        with_dates(keyed)
        .withColumn("city_key", F.coalesce("city_key", city_match_key(F.lit(None).cast("string"))))
        .drop("_athlete")
    )


def weather_match_keys(clean: DataFrame, venues: DataFrame) -> DataFrame:
    """Distinct (city_key, month_name) pairs of the performance candidates.

    The city key depends only on the venue and the month only on the date, and
    the candidate lookups are left joins on unique keys, so the pairs come from
    the distinct (venue, month) pairs of the candidate lines: the line table is
    scanned and reduced on the map side, never joined.
    """
    return venue_match_keys(candidate_lines(clean).select("venue_name", "month_name").distinct(), venues).select(
        "city_key", "month_name"
    ).distinct()


def venue_match_keys(pairs: DataFrame, venues: DataFrame) -> DataFrame:
    """Add the looked-up ``venue_key`` and the ``city_key`` of its city to distinct (venue_name, month_name) pairs."""
    return (
        pairs.withColumn("_venue", title_case(strip("venue_name")))
        .join(venue_lookup(venues), "_venue", "left")
        .select(*pairs.columns, "venue_key", city_match_key("city_name").alias("city_key"))
    )


def weather_keys(weather: DataFrame) -> DataFrame:
    return weather.select("weather_key", city_match_key("venue_name").alias("city_key"), "month_name")


def match_weather(keys: DataFrame, weather: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Weather key for each of the stored distinct (city_key, month_name) pairs.

    Equal keys take the highest weather key among the city's rows for that
    month; the rest go to the similarity tier (containment or character-set
    Jaccard, ties to the lowest key). Returns city_key, month_name,
    weather_key, score and tier ('exact' or 'fuzzy').
    """
    wk = weather_keys(weather)
    exact = keys.join(
        wk.groupBy("city_key", "month_name").agg(F.max("weather_key").alias("weather_key")),
        ["city_key", "month_name"],
    ).select("city_key", "month_name", "weather_key", F.lit(100.0).alias("score"), F.lit("exact").alias("tier"))
    misses = keys.join(exact, ["city_key", "month_name"], "left_anti")
    fuzzy = best_similar(
        misses, wk, key="city_key", block=["month_name"], target_id="weather_key",
        threshold=threshold, include_exact=False,
    )
    return exact.unionByName(fuzzy.select("city_key", "month_name", "weather_key", "score", "tier"))


def linked_performances(clean: DataFrame, athletes: DataFrame, events: DataFrame, venues: DataFrame,
                        matches: DataFrame) -> DataFrame:
    """Candidates with all keys, before the missing-key filter and grain deduplication.

    ``matches`` is the stored result of ``match_weather``.
    """
    cands = performance_candidates(clean, athletes, events, venues)
    return cands.join(matches.select("city_key", "month_name", "weather_key", F.col("tier").alias("weather_tier")),
                      ["city_key", "month_name"], "left")


def has_required_keys() -> Column:
    """A linked row has a weather, an athlete and an event key (a venue key may be missing)."""
    return F.col("weather_key").isNotNull() & F.col("athlete_key").isNotNull() & F.col("event_key").isNotNull()


def keyed_rows(linked: DataFrame, default_venue_key: int = DEFAULT_VENUE_KEY) -> DataFrame:
    """Rows with weather, athlete and event keys; a missing venue key takes the default venue."""
    return linked.where(has_required_keys()).withColumn(
        "venue_key", F.coalesce(F.col("venue_key"), F.lit(default_venue_key).cast("bigint"))
    )


GRAIN = ["athlete_key", "event_key", "venue_key", "weather_key", "competition_date"]


def performance_rows(keyed: DataFrame) -> DataFrame:
    """Keyed lines with the columns and types of performances."""
    return keyed.select(
        *GRAIN, "line_no",
        F.col("result_numeric").cast("decimal(10,3)").alias("result_value"),
        F.col("wind_reading").try_cast("decimal(4,2)").alias("wind_reading"),
        F.col("pos").alias("position_finish"),
        "data_source",
        F.lit(8).alias("data_quality_score"),
    )


def reconcile_performances(linked: DataFrame) -> DataFrame:
    """One performance per fact grain, the earliest line surviving; keeps ``line_no`` for lineage.

    ``linked`` is the result of ``linked_performances``. Numbering reads the survivors twice, from one shuffle.
    """
    survivors = keep_first(performance_rows(keyed_rows(linked)), GRAIN, ["line_no"])
    return assign_keys(survivors, "performance_key", ["line_no"]).select(*PERFORMANCE_COLUMNS, "line_no")
