"""Athletes across spellings, counts of active athletes and learned limits, against plain computations."""
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from altimark.operators.components import smallest_reachable
from altimark.plans import activity, spellings

CLEAN = "line_no long, athlete_name string, gender string"


def one_edit(a, b):
    """Whether two names are equal, one letter apart or have two neighbours swapped."""
    if a == b:
        return True
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_athletes(lines):
    """``line_no`` to athlete of ``(line_no, name, gender, born)``, comparing all lines."""
    fit = lambda g, h: g == h or "U" in (g, h)
    dated = [x for x in lines if x[3]]
    label = {x[0]: x[0] for x in dated}
    changed = True
    while changed:
        changed = False
        for a in dated:
            for b in dated:
                if a[3] == b[3] and fit(a[2], b[2]) and label[a[0]] < label[b[0]] and one_edit(a[1], b[1]):
                    label[b[0]], changed = label[a[0]], True
    for n, name, gender, born in lines:
        if not born:
            found = {label[x[0]] for x in dated if x[1] == name and fit(x[2], gender)}
            label[n] = found.pop() if len(found) == 1 else (name, gender)
    lowest = {}
    for n, athlete in label.items():
        lowest[athlete] = min(n, lowest.get(athlete, n))
    return {n: lowest[athlete] for n, athlete in label.items()}


def test_athletes_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(3)
    lines = [(n, "".join(rng.choices("ABC", k=rng.randint(0, 7))), rng.choice("FMMU"), rng.choice(["2000-01-01", "1999-12-31", None]))
             for n in rng.sample(range(1000), 260)]
    got = spellings.link_athlete_spellings(
        spark.createDataFrame([x[:3] for x in lines], CLEAN),
        spark.createDataFrame([(x[0], x[3]) for x in lines], "line_no long, dob string")).collect()
    assert {r.line_no: r.athlete_id for r in got} == plain_athletes(lines)
    assert len(got) == len(lines)


def test_misspelled_athletes_are_joined_and_namesakes_kept_apart(spark):
    rows = [
        (5, "JOSÉ DÍAZ", "male", "1990-02-03"), (2, "Jose  Diaz", "M", "1990-02-03"), (3, "JOSE DAIZ JR.", None, "1990-02-03"),
        (4, "JOSE DIAZ", "M", "1991-02-03"),  # a namesake
        (1, "JOSE DIAZ", "M", None),  # one of the two, but which?
        (6, "JOSE DAIZ", "M", "no date"), (7, "JOSE DIAZ", "F", "1990-02-03"), (8, "JOSÉ DIAZ", "M", "1990-02-03"),
    ]
    got = spellings.link_athlete_spellings(
        spark.createDataFrame([r[:3] for r in rows], CLEAN), spark.createDataFrame([(r[0], r[3]) for r in rows], "line_no long, dob string"))
    # Line 3 has no gender, so it also joins the woman of line 7.
    assert {r.line_no: r.athlete_id for r in got.collect()} == {5: 2, 2: 2, 3: 2, 4: 4, 1: 1, 6: 2, 7: 2, 8: 2}


def test_no_lines_have_no_athletes(spark):
    assert spellings.link_athlete_spellings(
        spark.createDataFrame([], CLEAN), spark.createDataFrame([], "line_no long, dob string")).count() == 0


def test_long_chains_reach_their_smallest_node(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 300)
    links = list(zip(nodes[:200], nodes[1:200])) + [(nodes[200], x) for x in nodes[201:]]
    got = {r.node: r.label for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(nodes[:200], min(nodes[:200])), **dict.fromkeys(nodes[200:], min(nodes[200:]))}


@pytest.fixture(scope="module")
def star(spark):
    rng = random.Random(4)
    days = [dt.date(2020, 1, 5) + dt.timedelta(days=rng.randrange(900)) for _ in range(60)]
    days = [d for d in days if (d.year, d.month) != (2021, 3)]
    facts = [(rng.choice([1, 2, 3]), rng.randrange(len(days)), rng.choice([1, 7, 32_768, 32_769, 70_000, rng.randint(1, 90_000)]))
             for _ in range(300)]
    groups = {1: "Sprint", 2: "Sprint", 3: "Throws"}
    return (
        spark.createDataFrame(facts, "event_key long, date_key long, athlete_key long"),
        spark.createDataFrame(list(groups.items()), "event_key long, event_group string"),
        spark.createDataFrame(list(enumerate(days)), "date_key long, full_date date"),
        [(groups[e], days[d].replace(day=1), a) for e, d, a in facts],
    )


def test_active_athletes_equal_distinct_counts(spark, star):
    *tables, rows = star
    summaries = activity.monthly_athletes(*tables)
    got = {(r.event_group, r.month): tuple(r)[2:] for r in activity.active_athletes(summaries).collect()}
    month, last = min(m for _, m, _ in rows), max(m for _, m, _ in rows)
    want = {}
    while month <= last:
        year_ago = month.replace(year=month.year - 1)
        for group in ("Sprint", "Throws"):
            mine = [(m, a) for g, m, a in rows if g == group]
            before = {a for m, a in mine if m < month}
            ever = {a for m, a in mine if m <= month}
            want[group, month] = (len({a for m, a in mine if m == month}), len({a for m, a in mine if year_ago < m <= month}),
                                  len(ever), len(ever - before))
        month = (month + dt.timedelta(days=32)).replace(day=1)
    assert got == want
    first, end = dt.date(2020, 4, 1), dt.date(2021, 6, 1)
    between = {r.event_group: r.athletes for r in activity.athletes_between(summaries, first, end).collect()}
    assert between == {g: len({a for h, m, a in rows if h == g and first <= m <= end}) for g in ("Sprint", "Throws")}
    assert activity.active_athletes(summaries.where("false")).count() == 0
