"""Nearest weather cities, effects of the conditions and record progressions, against plain computations."""
import datetime as dt
import math
import random

import numpy as np
import pytest

from altimark.plans import analytics

ROWS = ("event_name string, gender string, athlete_key long, event_group string, altitude int, altitude_category string, "
        "temperature double, temperature_category string, result_value double, performance_score double")


def test_record_progression_by_hand(spark):
    days = [dt.date(2000, 1, d) for d in (1, 2, 5, 9)]
    dims = {
        "dim_event": spark.createDataFrame([(1, "100 Metres", "seconds"), (2, "Long Jump", "meters")],
                                           "event_key long, event_name string, measurement_unit string"),
        "dim_athlete": spark.createDataFrame([(1, "Ann"), (2, "Bea")], "athlete_key long, athlete_name string"),
        "dim_venue": spark.createDataFrame([(1, "Oslo"), (2, "Rome")], "venue_key long, venue_name string"),
        "dim_date": spark.createDataFrame(list(enumerate(days)), "date_key long, full_date date"),
    }
    fact = spark.createDataFrame(
        # athlete, event, venue, date; the latest date comes first
        [(1, 1, 1, 3, "F", 10.5), (2, 1, 1, 0, "F", 11.0), (1, 1, 2, 0, "F", 11.0), (1, 1, 1, 0, "F", 11.0),
         (2, 1, 1, 1, "F", 11.0), (2, 1, 1, 2, "F", 10.9), (1, 2, 1, 0, "F", 6.0), (1, 2, 1, 1, "F", 5.0),
         (1, 2, 1, 2, "F", 6.5), (1, 2, 1, 0, None, 4.0)],
        "athlete_key long, event_key long, venue_key long, date_key long, gender string, result_value double")
    got = {tuple(r) for r in analytics.record_progression(fact, dims).collect()}
    assert got == {
        ("100 Metres", "F", days[0], 11.0, "Ann", "Oslo", None, 4), ("100 Metres", "F", days[2], 10.9, "Bea", "Oslo", 11.0, 4),
        ("100 Metres", "F", days[3], 10.5, "Ann", "Oslo", 10.9, None),
        ("Long Jump", "F", days[0], 6.0, "Ann", "Oslo", None, 4), ("Long Jump", "F", days[2], 6.5, "Ann", "Oslo", 6.0, None),
        ("Long Jump", None, days[0], 4.0, "Ann", "Oslo", None, None),
    }
