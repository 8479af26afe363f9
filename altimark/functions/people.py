"""Athlete names and genders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from altimark.functions.text import col_of, collapse_spaces, strip

# Generational suffixes removed from matching keys, each tested once, in this order.
NAME_SUFFIXES = [" JR", " SR", " III", " II", " JUNIOR", " SENIOR"]
# Punctuation deleted from matching keys.
NAME_PUNCTUATION = ".,'"

FEMALE_CODES = ["female", "f", "w"]
MALE_CODES = ["male", "m"]


def athlete_name_key(c: str | Column) -> Column:
    """Matching key for an athlete: upper case, single spaces, no ``.`` ``,`` ``'``, no suffix.

    Suffixes are removed only from the end, each at most once; trimming follows
    a removal only.
    """
    key = s = F.translate(collapse_spaces(F.upper(col_of(c))), NAME_PUNCTUATION, "")
    for suffix in NAME_SUFFIXES:
        s = F.regexp_replace(s, r"(?sU)^\s*(.*?)\s*" + suffix.replace(" ", r"\x20") + "$", "$1")
    return F.when(key.rlike("(" + "|".join(NAME_SUFFIXES) + ")$"), s).otherwise(key)


def normalize_gender(c: str | Column) -> Column:
    """``F`` for female, f, w; ``M`` for male, m (after trim and lower case); else ``U``."""
    g = F.lower(strip(c))
    return F.when(g.isin(FEMALE_CODES), "F").when(g.isin(MALE_CODES), "M").otherwise("U")
