"""One athlete behind different spellings, told from namesakes by the date of birth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from altimark.functions.people import athlete_name_key, normalize_gender
from altimark.functions.text import remove_accents
from altimark.operators.components import smallest_reachable
from altimark.sources.store import stored

GENDERS = ("F", "M", "U")

# What a text derived from a name stands for; positive numbers are the place of a deleted letter.
WHOLE, SWAPPED = -1, 0


def genders_fit(a: str | Column, b: str | Column) -> Column:
    """Equal genders fit, and an unknown one fits any."""
    a, b = (F.lit(g) if isinstance(g, str) else g for g in (a, b))
    return (a == b) | (a == "U") | (b == "U")


def near_texts(name: str) -> Column:
    """Array of ``(text, at)``: the name, the name without each of its letters, and with neighbours swapped.

    Swaps are listed only where they put the smaller letter first; the other spelling of
    such a pair then is the name that the swap leads to.
    """
    c, size = F.col(name), F.length(name)

    def letter(i: Column) -> Column:
        return F.substr(c, i, F.lit(1))

    def up_to(i: Column) -> Column:
        return F.substr(c, F.lit(1), i)

    places = F.filter(F.sequence(F.lit(0), size), lambda i: i > 0)
    turned = F.filter(places, lambda i: (i < size) & (letter(i) > letter(i + 1)))
    return F.concat(
        F.array(F.struct(c.alias("text"), F.lit(WHOLE).alias("at"))),
        F.transform(places, lambda i: F.struct(F.concat(up_to(i - 1), F.substr(c, i + 1)).alias("text"), i.alias("at"))),
        F.transform(turned, lambda i: F.struct(
            F.concat(up_to(i - 1), letter(i + 1), letter(i), F.substr(c, i + 2)).alias("text"), F.lit(SWAPPED).alias("at"))),
    )


def one_edit_links(people: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all of ``people(node, name, gender, born)`` who are one edit apart.

    Linked people share the date of birth, have fitting genders, and names that are equal or
    differ by one inserted, deleted or replaced letter or two swapped neighbours. Not every
    such pair is listed, but a path of links joins it. Names meet at the texts of
    ``near_texts``: a whole name meets the texts made from others, and two names without the
    letter at the same place differ in that letter at most. As people are distinct, few can
    meet at one text, however many share a date of birth.
    """
    texts = people.select("node", "gender", "born", F.inline(near_texts("name")))
    same_text = Window.partitionBy("born", "text")
    same_place = Window.partitionBy("born", "text", "at")
    met = []
    for gender in GENDERS:
        fits = genders_fit(F.col("gender"), gender)
        whole = F.min(F.when((F.col("at") == WHOLE) & (F.col("gender") == gender), F.col("node"))).over(same_text)
        replaced = F.min(F.when((F.col("at") > 0) & (F.col("gender") == gender), F.col("node"))).over(same_place)
        met += [F.when(fits, whole), F.when(fits, replaced)]
    links = texts.select(F.col("node").alias("a"), F.array(*met).alias("met")).select("a", F.explode("met").alias("b"))
    return links.where(F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()


def link_athlete_spellings(clean_results: DataFrame, births: DataFrame) -> DataFrame:
    """``(line_no, athlete_name, athlete_id)``: the athlete of every clean result line.

    ``births(line_no, dob)`` gives the dates of birth as text. Lines with the same date of
    birth belong to one athlete if their names are one edit apart (see ``one_edit_links``),
    and so do lines linked through others. A line without a valid date joins the athlete that
    has its exact name and a fitting gender; if there is none or more than one, the undated
    lines of that name and gender are an athlete of their own. ``athlete_id`` is the
    athlete's lowest line number.
    """
    dated = births.select("line_no", F.try_to_date("dob", "yyyy-MM-dd").alias("born"))
    lines = clean_results.select(
        "line_no", "athlete_name", remove_accents(athlete_name_key("athlete_name")).alias("name"),
        normalize_gender("gender").alias("gender"),
    ).join(dated, "line_no", "left")
    people = stored(lines.groupBy("name", "gender", "born").agg(F.min("line_no").alias("node")), "people")
    known = people.where(F.col("born").isNotNull())
    labels = smallest_reachable(one_edit_links(known))
    known = known.join(labels, "node", "left").select("node", "name", "gender", F.coalesce("label", "node").alias("athlete"))
    ends = [end(F.when(genders_fit(F.col("gender"), g), F.col("athlete"))).alias(f"{name}_{g}")
            for g in GENDERS for name, end in (("least", F.min), ("most", F.max))]
    named = known.groupBy("name").agg(*ends)
    only = F.coalesce(*[
        F.when((F.col("gender") == g) & (F.col(f"least_{g}") == F.col(f"most_{g}")), F.col(f"least_{g}")) for g in GENDERS])
    undated = people.where(F.col("born").isNull()).join(named, "name", "left").select(
        "node", F.coalesce(only, F.col("node")).alias("athlete"))
    members = known.select("node", "athlete").unionByName(undated)
    lowest = members.groupBy("athlete").agg(F.min("node").alias("athlete_id"))
    ids = people.join(members.join(lowest, "athlete"), "node").select(
        F.col("name").alias("n"), F.col("gender").alias("g"), F.col("born").alias("b"), "athlete_id")
    same = (F.col("name") == F.col("n")) & (F.col("gender") == F.col("g")) & F.col("born").eqNullSafe(F.col("b"))
    return lines.join(ids, same).select("line_no", "athlete_name", "athlete_id")
