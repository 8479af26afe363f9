"""Runs: stretches of text in which the same words return again and again at a fixed distance.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are the
same) and length of at least ``max(24, 3 * q)`` that cannot be extended on either side.

Periods are searched by octaves: 1, 2-3, 4-7 and so on. For an octave that begins with ``P``,
a text has a mark every ``max(8, P)`` words, its *step*. The words in which a run equals itself
one period later cover a whole step after one of the marks, whatever its period in the octave, so
only tiles in which a step's words return at such a distance can hold part of a run. Those
tiles, which overlap, are dealt to all tasks, so one long text is worked on by many. In each
tile, Z-functions to both sides of a mark tell how far every period reaches. The fragments
found are put together by text and period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from altimark.llm.tables import stored

MIN_LENGTH, MIN_PERIODS = 24, 3
LEAST_STEP = 8
MARKS_IN_TILE = 16
WORDS_AT_ONCE = 1 << 20
TILE = "text_key binary, first_period int, tile_start long, words binary"
FRAGMENT = "text_key binary, period long, match_start long, match_end long"


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def z_function(s: list[int]) -> list[int]:
    """For each position, how many items from there on equal the beginning of ``s``."""
    z, left, right, n = [0] * len(s), 0, 0, len(s)
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and s[k] == s[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def proper_divisors_by_a_prime(n: int) -> list[int]:
    """``n`` divided by each of its prime factors; every smaller period of a run divides one of them."""
    found, rest, p = [], n, 2
    while p * p <= rest:
        if rest % p == 0:
            found.append(n // p)
            while rest % p == 0:
                rest //= p
        p += 1
    return found + [n // rest] if rest > 1 else found


def tiles(texts: list[list[bytes]], keys: list[bytes]) -> Iterator[tuple[bytes, int, int, bytes]]:
    """Tiles ``(text_key, first_period, tile_start, words)`` that may hold part of a run.

    All texts stand in one array, the longest first, with numbers for words that no two
    texts share, so the steps of all texts are compared together.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    order = [i for i in order if len(texts[i]) >= MIN_LENGTH]
    numbers, numbered = count(), []
    for i in order:
        known = dict.fromkeys(texts[i])
        known.update(zip(known, numbers, strict=False))
        numbered.append(np.fromiter(map(known.__getitem__, texts[i]), np.int32, len(texts[i])))
    sizes = np.array([len(w) for w in numbered], np.int64)
    first, period = 0, 1
    while period * MIN_PERIODS <= (sizes[0] if len(sizes) else 0):
        # Texts long enough for the octave, each from a mark on, so that its marks are the array's.
        step = max(LEAST_STEP, period)
        sizes = sizes[sizes >= max(MIN_LENGTH, MIN_PERIODS * period)]
        starts = np.cumsum([0, *(-(-sizes // step) * step)])
        words = -1 - np.arange(starts[-1] + 2 * step)  # between texts, each number once
        for at, w in zip(starts[:-1], numbered, strict=False):
            words[at : at + len(w)] = w
        # The hash of the words up to ``span`` from each position; spans double up to the step.
        hashes, span = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
        while span < step:
            ahead = np.concatenate([hashes[span:], np.zeros(span, np.uint64)])
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ahead * np.uint64(0x94D049BB133111EB)
            span *= 2
        rows = hashes.reshape(-1, step)
        periods = slice(period, 2 * period) if period < step else slice(0, step)
        later = rows[:-1, periods] if period < step else rows[1:, periods]
        marks = np.flatnonzero((later == rows[:-1, :1]).any(1)) * step
        owner = starts.searchsorted(marks, "right") - 1
        inside = (marks - starts[owner]) // (step * MARKS_IN_TILE)
        for text, tile in sorted(set(zip(owner.tolist(), inside.tolist(), strict=True))):
            start = max(0, (tile * MARKS_IN_TILE - 1) * step)
            end = ((tile + 1) * MARKS_IN_TILE + 1) * step + 2 * period
            yield keys[order[text]], period, start, relative(numbered[text][start:end]).tobytes()
        period *= 2


def relative(words: np.ndarray) -> np.ndarray:
    """Numbers for words that depend on nothing outside the tile, so equal texts give equal tiles."""
    return np.unique(words, return_inverse=True)[1].astype("<i4")


def find_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["text_key", "first_period", "tile_start", "words"]
    for batch in batches:
        texts, keys, size = [], [], 0
        for text, key in zip(batch.text, batch.text_key, strict=True):
            texts.append(split_words(text))
            keys.append(bytes(key))
            size += len(texts[-1])
            if size > WORDS_AT_ONCE:
                yield pd.DataFrame(tiles(texts, keys), columns=columns)
                texts, keys, size = [], [], 0
        yield pd.DataFrame(tiles(texts, keys), columns=columns)


def solve_tile(words: list[int], period: int, start: int) -> Iterator[tuple[int, int, int]]:
    """``(period, match_start, match_end)`` of every period of the octave that holds for a whole step.

    Words from ``match_start`` to before ``match_end`` equal those one period later. Periods that
    are a multiple of a smaller one are left to it.
    """
    step = max(LEAST_STEP, period)
    found: dict[int, tuple[int, int]] = {}
    for mark in range(0, len(words) - step, step):
        ahead = z_function(words[mark : mark + 2 * step + 2 * period])
        held = [p for p in range(period, min(2 * period, len(ahead))) if ahead[p] >= step]
        held = [p for p in held if not any(ahead[q] >= p - q for q in proper_divisors_by_a_prime(p))]
        if not held:
            continue
        # Backwards from the mark, against the words that end each period after it.
        before, after = words[max(0, mark - step) : mark][::-1], words[max(0, mark - step) : mark + held[-1]][::-1]
        back = z_function([*before, -1, *after])[len(before) + 1 :]
        for p in held:
            low, high = mark - back[held[-1] - p], mark + ahead[p]
            if p in found and low <= found[p][1]:
                low = found[p][0]
            elif p in found:
                yield p, start + found[p][0], start + found[p][1]
            found[p] = low, high
    for p, (low, high) in found.items():
        yield p, start + low, start + high


def solve_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["text_key", "period", "match_start", "match_end"]
    for batch in batches:
        yield pd.DataFrame([
            (bytes(key), *fragment)
            for key, period, start, words in batch.itertuples(index=False)
            for fragment in solve_tile(np.frombuffer(words, "<i4").tolist(), period, start)
        ], columns=columns)


def text_key(text):
    """Digest that stands for a text, so that copies are searched once."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def periodic_runs(texts: DataFrame) -> DataFrame:
    """``(text_key, start, length, period)`` of every run in a table's ``text`` column, by word number.

    ``text_key`` is the function of that name of the text; copies of a text share their rows.
    Null, empty and short texts have no runs.
    """
    keyed = texts.select(text_key(F.col("text")).alias("text_key"), "text")
    # Distinct tiles: copies of a text are dropped before and after the shuffle.
    found = keyed.mapInPandas(find_tiles, TILE).distinct().mapInPandas(solve_tiles, FRAGMENT)
    # Fragments of one run touch or overlap; those of different runs with one period never do.
    by_period = Window.partitionBy("text_key", "period").orderBy("match_start", "match_end")
    reach = F.max("match_end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("match_start") > reach, F.lit(True)).cast("int")
    numbered = found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_period))
    runs = numbered.groupBy("text_key", "period", "run").agg(F.min("match_start").alias("start"), F.max("match_end").alias("end"))
    runs = runs.select("text_key", "start", (F.col("end") + F.col("period") - F.col("start")).alias("length"), "period")
    return runs.where((F.col("length") >= MIN_LENGTH) & (F.col("length") >= MIN_PERIODS * F.col("period")))


@F.pandas_udf(StringType())
def without_repeats(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts in which each run keeps only its first period, with one space between words."""

    def kept(text, found) -> str:
        words = split_words(text)
        stays = np.ones(len(words), bool)
        for run in found if found is not None else ():
            stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
        return b" ".join([w for w, stay in zip(words, stays, strict=True) if stay]).decode("utf-8", "surrogatepass")

    return pd.Series([kept(*row) for row in zip(texts, runs, strict=True)], dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs``, an array of ``(start, period, length)`` in that order, and ``collapsed``, the text without repeats.

    Rows and other columns stay as they are; columns of these two names are replaced. Texts
    that are null, empty or without runs get an empty array.
    """
    runs = stored(periodic_runs(docs), "runs")
    found = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    by_text = stored(runs.groupBy("text_key").agg(found.alias("found")), "runs_by_text")
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("text_key"))
    # Merged at every size: a broadcast of the runs would not hold for larger tables.
    joined = rows.join(by_text.hint("merge"), "text_key", "left")
    return joined.select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("runs", "collapsed")],
        F.coalesce("found", F.array().cast(by_text.schema["found"].dataType)).alias("runs"),
        without_repeats("row.text", "found").alias("collapsed"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with most periods, and digests of all runs and of the collapsed text, per document."""
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("exponent"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
