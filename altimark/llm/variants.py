"""Spelling variants: rare words one letter away from a far more common one.

The vocabulary is counted over all texts, then cut into groups of words that agree in all but
one region, in which a single edit can lie: at first either half of a word. Groups above a
size are cut again, with half the region, so no task ever holds a large one and no pair is
lost. Within a group, sorted, each word is compared with those after it. The banded rows of
the edit matrix are kept for every letter of the last word compared, so the next one only
computes rows beyond the beginning that both share; once that beginning is more than one
edit away, all words with it are skipped.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, product
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.llm.tables import stored

MIN_LETTERS, MIN_COUNT = 7, 2
TIMES_MORE = 10
GROUP_WORDS = 50
TEXTS_AT_ONCE = 2000
FILE = ["file", "short", "low", "high"]


def letter_runs(text: str | None, least: int = 1) -> list[str]:
    """Whole runs of at least so many Latin letters; only A-Z are lower-cased."""
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return re.findall("[A-Za-zÀ-ÿ]{%d,}" % least, lowered)


def count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            found: Counter[str] = Counter()
            for text in batch.text[at : at + TEXTS_AT_ONCE]:
                found.update(letter_runs(text, MIN_LETTERS))
            yield pd.DataFrame(found.items(), columns=["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for words of at least seven letters that occur at least twice in all texts."""
    counts = docs.select("text").mapInPandas(count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def filed(words: DataFrame) -> DataFrame:
    """Add the group of each row: words that agree before ``low`` and after ``high``.

    ``low`` and ``high`` count letters of the shorter word of a pair, which has ``short`` letters.
    """
    before, after = F.expr("left(word, low)"), F.expr("right(word, short - high)")
    return words.withColumn("file", F.xxhash64("short", "low", "high", before, after))


def halves(words: DataFrame) -> DataFrame:
    """Each row twice, with either half of the region in which an edit may lie."""
    middle = F.expr("(low + high) div 2").cast("int")
    regions = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    cut = words.select("word", "n", "short", F.explode(regions).alias("region"))
    return filed(cut.select("word", "n", "short", "region.low", "region.high"))


def small_groups(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Rows ``(file, short, low, high, word, n)``; any two words one edit apart share a ``file``.

    A group has at most ``group_words`` words, unless all of them differ in a single letter.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    whole = vocabulary.select("word", "n", lengths).withColumns({"low": F.lit(0), "high": F.col("short")})
    rows, done = stored(halves(whole), "word_files"), []
    while True:
        large = rows.where("high - low > 1").groupBy("file").count().where(F.col("count") > group_words)
        large = stored(large.select("file"), "large_files")
        if large.isEmpty():
            break
        done.append(rows.join(large, "file", "left_anti"))
        rows = stored(halves(rows.join(large, "file", "left_semi")), "word_files")
    for other in done:
        rows = rows.unionByName(other)
    return rows.select(*FILE, "word", "n")


def next_rows() -> list[int]:
    """What follows each row of the banded edit matrix, for each way the next letter can match.

    Row ``d`` holds the distances of a word's first ``d`` letters to the first ``d - 1``, ``d`` and
    ``d + 1`` of another, two standing for more than one, as digits to base three. The next
    letter may equal the other word's letters ``d - 1``, ``d`` and ``d + 1``: one bit each.
    """
    found = []
    for row, match in product(range(27), range(8)):
        left, on, right = row // 9, row // 3 % 3, row % 3
        first, second, third = (not match & bit for bit in (1, 2, 4))
        left = min(left + first, on + 1)
        on = min(on + second, right + 1, left + 1)
        right = min(right + third, on + 1)
        found.append(min(left, 2) * 9 + min(on, 2) * 3 + min(right, 2))
    return found


NEXT_ROW = next_rows()
FIRST_ROW, FAR_ROW = 10, 26
# By the other word's length less this one's, plus one: rows whose last distance is one.
ONE_EDIT = [{row for row in range(27) if row // 3**(2 - i) % 3 == 1} for i in range(3)]


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of any two words of a sorted list without repeats that are one edit apart."""
    shared = [len(os.path.commonprefix(pair)) for pair in zip(words, words[1:], strict=False)]
    for i, word in enumerate(words):
        size, before, letters, after = len(word), "\0" + word + "\0\0", word + "\0\0\0", word[1:] + "\0\0\0\0"
        rows = [FIRST_ROW] * (size + 3)
        same, j = size, i + 1
        while j < len(words):
            other = words[j]
            same = depth = min(same, shared[j - 1])
            row = rows[depth]
            for c in other[depth:]:
                row = NEXT_ROW[row * 8 + (c == before[depth]) + 2 * (c == letters[depth]) + 4 * (c == after[depth])]
                depth += 1
                if row == FAR_ROW:
                    break
                rows[depth] = row
            j += 1
            if row == FAR_ROW:
                # Words that share the beginning up to here are as far away.
                same = depth - 1
                while j < len(words) and shared[j - 1] >= depth:
                    j += 1
            else:
                same = depth
                if abs(size - depth) < 2 and row in ONE_EDIT[size - depth + 1]:
                    yield i, j - 1


def edit_in(a: str, b: str, low: int, high: int) -> bool:
    """Whether the edit between two words, placed as far back as it can be, lies in the region.

    Just one of the groups that hold both words has that region. A letter added between two
    halves belongs to the first.
    """
    at = len(os.path.commonprefix((a, b)))
    return low <= at < high if len(a) == len(b) else (low < at or low == 0) and at <= high


def compare_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both directions of every near pair, from rows sorted by group and word."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = []
    for (_, short, low, high), group in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        words, counts = zip(*[row[4:] for row in group], strict=True)
        for i, j in near_pairs(words):
            a, b = words[i], words[j]
            # Two words of the greater length meet in the group of that length.
            if min(len(a), len(b)) == short and edit_in(a, b, low, high):
                found += [(a, b, counts[j]), (b, a, counts[i])]
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
            found = []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of vocabulary words one letter inserted, deleted or replaced apart."""
    groups = small_groups(vocabulary, group_words).repartition("file").sortWithinPartitions(*FILE, "word")
    return groups.mapInPandas(compare_groups, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where following the forms ends.

    Each pass doubles the steps taken. Forms are ten times as frequent as their variants, so
    no chain has more than 19 steps and five passes are enough.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = ahead.join(after, "root", "left")
        if longer.where("next is not null").isEmpty():
            return ahead
        ahead = stored(longer.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of the texts' vocabulary.

    ``form`` is the most frequent word one letter away (of several, the first by code points) if it is at least
    ten times as frequent; ``root`` is where following the forms ends, the word itself if it has
    none. Null and empty texts have no words, repeated rows count again, other columns are not read.
    """
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best = words.join(near, "word", "left").withColumn("best_n", -F.col("best.order"))
    common = F.col("best_n") >= TIMES_MORE * F.col("n")
    result = stored(best.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best_n")).alias("form_n"),
    ), "word_forms")
    return result.join(roots(result.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
