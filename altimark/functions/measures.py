"""Fact measures: plausibility, power-law score, temperature factor and altitude adjustment.

Each function takes columns and returns a column; rule values arrive as
columns too (attached by a rule join), so one projection scores every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from altimark.functions.rules import (
    LINEAR_DISTANCE_DEFAULT,
    LINEAR_DISTANCE_RULES,
    LINEAR_TIME_DEFAULT,
    LINEAR_TIME_RULES,
)
from altimark.functions.text import col_of

MIN_SCORE, MAX_SCORE = 0.0, 1400.0
DEFAULT_SCORE = 500.0

# Event group to duration class; other groups are "Field".
DURATION_CLASSES = {
    "Sprint": "Sprint", "Hurdles": "Sprint", "Distance": "Distance",
    "Middle Distance": "Middle Distance", "Jumps": "Jumps", "Throws": "Throws",
}

OPTIMAL_TEMPERATURE = 11.0
# Temperature penalty per degree away from the optimum, by duration class.
TEMPERATURE_RATES = {"Sprint": 0.001, "Jumps": 0.001, "Throws": 0.001,
                     "Middle Distance": 0.002, "Distance": 0.004}
DEFAULT_TEMPERATURE_RATE = 0.002
MIN_FACTOR, MAX_FACTOR = 0.5, 1.5

BASELINE_ALTITUDE = 300.0
# Altitude effect per 1000 m above the baseline: (duration classes, how the mark is corrected, rate).
# "divide" removes a help or penalty that lengthened the mark, "multiply" one that shortened it.
ALTITUDE_EFFECTS = [
    (("Middle Distance", "Distance"), "divide", 0.063),
    (("Sprint",), "multiply", 0.0095),
    (("Throws",), "divide", 0.012),
    (("Jumps",), "divide", 0.008),
]
MAX_ADJUSTED = 999999.0

MALE_TABLE_CODES = ["M", "MALE", "MEN"]


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def duration_class(group: str | Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in DURATION_CLASSES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col_of(group)), F.lit("Field"))


def rule_table_for(gender: str | Column) -> Column:
    """Bounds table used for a gender: men's for M, MALE, MEN in any case, else women's."""
    return F.when(F.upper(col_of(gender)).isin(MALE_TABLE_CODES), "M").otherwise("F")


def is_plausible(result, event, unit, has_rule, min_time, max_time, min_distance, max_distance) -> Column:
    """Inclusive bounds check; rows without a matching rule, or whose rule has only the other kind of bound, pass."""
    r = col_of(result)
    timed = col_of(unit) == "seconds"
    lo = F.when(timed, col_of(min_time)).otherwise(col_of(min_distance))
    hi = F.when(timed, col_of(max_time)).otherwise(col_of(max_distance))
    within = F.coalesce(~(r > hi), F.lit(True)) & F.coalesce(~(r < lo), F.lit(True))
    return (
        F.when(r.isNull() | col_of(event).isNull() | (r <= 0), False)
        .when(~F.coalesce(col_of(has_rule), F.lit(False)), True)
        .otherwise(within)
    )


def power_score(result, event, unit, gender, coef_a, coef_b, coef_c) -> Column:
    """Points ``A * |r - B| ^ C`` clamped to [0, 1400].

    Invalid marks and genders other than exactly ``M`` or ``F`` score 500; an
    event without coefficients scores NULL; a measured mark at or below ``B``
    scores a tenth, without the upper clamp.
    """
    r, a, b, c = col_of(result), col_of(coef_a), col_of(coef_b), col_of(coef_c)
    raw = a * F.pow(F.abs(r - b), c)
    timed = _clamp(a * F.pow(F.abs(b - r), c), MIN_SCORE, MAX_SCORE)
    return (
        F.when(r.isNull() | col_of(event).isNull() | (r <= 0), F.lit(DEFAULT_SCORE))
        .when(~F.coalesce(col_of(gender).isin("M", "F"), F.lit(False)), F.lit(DEFAULT_SCORE))
        .when(a.isNull(), F.lit(None).cast("double"))
        .when(col_of(unit) == "seconds", timed)
        .when(r <= b, F.greatest(F.lit(0.0), raw * 0.1))
        .otherwise(_clamp(raw, MIN_SCORE, MAX_SCORE))
    )


def temperature_impact(temperature, group) -> Column:
    """``1 - |t - 11| * rate`` clamped to [0.5, 1.5]; a missing temperature gives 1."""
    t = col_of(temperature)
    cls = duration_class(group)
    rate = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in TEMPERATURE_RATES.items() for x in kv]), cls),
        F.lit(DEFAULT_TEMPERATURE_RATE),
    )
    factor = _clamp(1.0 - F.abs(t - OPTIMAL_TEMPERATURE) * rate, MIN_FACTOR, MAX_FACTOR)
    return F.when(t.isNull(), F.lit(1.0)).otherwise(factor)


def altitude_adjusted(result, altitude, group) -> Column:
    """Sea-level equivalent of a mark set above 300 m, clamped to [0, 999999]."""
    r, alt = col_of(result), col_of(altitude)
    cls = duration_class(group)
    k = (alt - BASELINE_ALTITUDE) / 1000.0
    adjusted = None
    for classes, how, rate in ALTITUDE_EFFECTS:
        value = r / (1.0 + k * rate) if how == "divide" else r * (1.0 + k * rate)
        cond = cls.isin(*classes)
        adjusted = F.when(cond, value) if adjusted is None else adjusted.when(cond, value)
    adjusted = _clamp(adjusted.otherwise(r), 0.0, MAX_ADJUSTED)
    return F.when(alt.isNull() | (alt <= BASELINE_ALTITUDE), r).otherwise(adjusted)


def linear_score(result, event, unit) -> Column:
    """Older linear score by event keyword; a missing mark gives NULL."""
    r = col_of(result)
    e = F.lower(col_of(event))
    base = k = None
    for word, b, rate in LINEAR_TIME_RULES:
        cond = e.contains(word)
        base = F.when(cond, b) if base is None else base.when(cond, b)
        k = F.when(cond, rate) if k is None else k.when(cond, rate)
    base = base.otherwise(LINEAR_TIME_DEFAULT[0])
    k = k.otherwise(LINEAR_TIME_DEFAULT[1])
    per_m = None
    for word, rate in LINEAR_DISTANCE_RULES:
        cond = e.contains(word)
        per_m = F.when(cond, rate) if per_m is None else per_m.when(cond, rate)
    per_m = per_m.otherwise(LINEAR_DISTANCE_DEFAULT)
    timed = F.greatest(F.lit(0.0), 1000.0 - (r - base) * k)
    measured = F.least(F.lit(1000.0), r * per_m)
    return F.when(r.isNull(), F.lit(None).cast("double")).when(col_of(unit) == "seconds", timed).otherwise(measured)
