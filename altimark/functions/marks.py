"""Performance marks: ``9.58``, ``1:40.91`` and ``2:01:09`` into seconds or metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from altimark.functions.text import DECIMAL_NUMBER, col_of, strip

# Result codes that carry no mark: did not finish, disqualified, did not start, no mark.
STATUS_CODES = ["DNF", "DQ", "DNS", "NM", ""]

# Inclusive range of plausible numeric marks kept by the cleaning job.
MIN_RESULT = 0.1
MAX_RESULT = 50000.0


def _number(part: Column) -> Column:
    p = strip(part)
    return F.when(p.rlike(DECIMAL_NUMBER), p.try_cast("double"))


def parse_mark(c: str | Column) -> Column:
    """Seconds or metres from a mark; status codes, junk and more than two colons give NULL.

    Without a colon the mark is a plain number. ``m:s`` gives ``m*60 + s`` and
    ``h:m:s`` gives ``h*3600 + m*60 + s``; parts are not range-checked.

    Most marks are digits with at most one colon and are read as such at once, because
    trimming and checking every part of every line takes several times as long.
    """
    text = col_of(c)
    s = strip(c)
    parts = F.split(s, ":")
    n = F.size(parts)
    minutes = F.lit(60.0)
    return (
        F.when(text.rlike(r"^\d+(\.\d+)?\z"), text.try_cast("double"))
        .when(text.rlike(r"^\d+:\d+(\.\d+)?\z"),
              F.substring_index(text, ":", 1).try_cast("double") * minutes + F.substring_index(text, ":", -1).try_cast("double"))
        .when(text.isNull() | s.isin(STATUS_CODES), F.lit(None).cast("double"))
        .when(n == 1, F.lit(0.0) + _number(parts[0]))
        .when(n == 2, _number(parts[0]) * minutes + _number(parts[1]))
        .when(n == 3, _number(parts[0]) * F.lit(3600.0) + _number(parts[1]) * minutes + _number(parts[2]))
    )


def in_result_range(c: str | Column, lo: float = MIN_RESULT, hi: float = MAX_RESULT) -> Column:
    return col_of(c).between(lo, hi)
