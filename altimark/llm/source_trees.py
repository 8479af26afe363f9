"""Licences of the files of source trees: found word for word, named by a tag, or inherited from folders above."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.llm.tables import small_batches, small_rows, stored

MAX_LICENCES = 20_000
WORD = re.compile(r"[^\W_]+")
TAG = re.compile(r"SPDX-License-Identifier:([^\r\n]*)", re.IGNORECASE)
AROUND_NAMES = re.compile(r"[\s()\[\]{}<>]+")
LICENCE_FILE = r"(?i)^(license|licence|copying)([.-]|\z)"


def spaced(parts: list[str]) -> str:
    """The parts without regard to case, each between spaces."""
    return f" {' '.join(parts)} ".casefold()


def name_parts(text: str) -> list[str]:
    return [part for part in AROUND_NAMES.split(text) if part]


class LicenceFinder:
    """Finds licences in texts by their words or by name."""

    def __init__(self, licences: list[tuple[str, str]]):
        texts: dict[str, set[str]] = {}
        self.names: dict[str, set[str]] = {}
        for name, text in licences:
            words = WORD.findall(text)
            if words:
                texts.setdefault(spaced(words), set()).add(name)
                self.names.setdefault(spaced(name_parts(name)), set()).add(name)
        self.texts = ahocorasick.Automaton()
        for words, names in texts.items():
            self.texts.add_word(words, (len(words), names))
        self.texts.make_automaton()

    def find(self, content: str | None) -> list[str]:
        """Names of the licences that a text carries, each once, in code-point order."""
        if not content or not len(self.texts):
            return []
        found: set[str] = set()
        for line in TAG.findall(content):
            named = spaced(name_parts(line))
            found.update(*(names for name, names in self.names.items() if name.strip() and name in named))
        # A place inside a longer licence's place begins no earlier and ends no later.
        places = [(end - size, -end, names) for end, (size, names) in self.texts.iter(spaced(WORD.findall(content)))]
        reach = -1
        for _, end, names in sorted(places, key=lambda p: p[:2]):
            if -end > reach:
                found |= names
                reach = -end
        return sorted(found)


def own_licences(content: str, licences: DataFrame):
    """Column with the names of the licences that each text itself carries."""
    usable = licences.where(F.col("name").isNotNull() & F.col("text").isNotNull()).select("name", "text")
    known = [tuple(r) for r in small_rows(usable, MAX_LICENCES)]

    @F.arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LicenceFinder(known)
        for contents in batches:
            yield pa.array([finder.find(c.as_py()) for c in contents], pa.list_(pa.string()))

    return find(content)


def scan_source_trees(files: DataFrame, licences: DataFrame) -> DataFrame:
    """``(file_id, repo, path, licences, origin)`` for every row of ``files(file_id, repo, path, content)``.

    A file carries a licence whose words stand in it in unbroken order, unless a longer
    licence's words found there include them, and each licence that follows an SPDX tag by
    name. A file that carries none takes what licence files carry in the nearest folder,
    from its own upward within the repository. ``origin`` is ``file``, ``folder`` or
    ``none``. Null contents carry nothing, and files without a repository or path neither
    give nor take. Licences without a name or words are never found. Repeated rows stay,
    other columns are ignored.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    own = stored(files.select(
        "file_id", "repo", "path", folder.alias("folder"), own_licences("content", licences).alias("own")), "file_licences")
    placed = own.where(F.col("repo").isNotNull() & F.col("path").isNotNull())
    is_licence = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)
    given = placed.where(is_licence).select("repo", F.col("folder").alias("above"), F.explode("own").alias("name")).distinct()
    given = given.groupBy("repo", "above").agg(F.sort_array(F.collect_set("name")).alias("given"))

    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    open_folders = placed.where(F.size("own") == 0).select("repo", "folder").distinct()
    nearest = open_folders.select("repo", "folder", F.explode(F.array_distinct(above)).alias("above")).join(
        given, ["repo", "above"]).groupBy("repo", "folder").agg(F.max_by("given", F.length("above")).alias("given"))

    inherits = (F.size("own") == 0) & F.col("path").isNotNull()
    joined = own.withColumn("folder", F.when(inherits, F.col("folder"))).join(nearest, ["repo", "folder"], "left")
    return joined.select(
        "file_id", "repo", "path", F.coalesce("given", "own").alias("licences"),
        F.when(F.size("own") > 0, "file").when(F.col("given").isNotNull(), "folder").otherwise("none").alias("origin"),
    )


def source_file_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of every file of the stored source trees."""
    small_batches(spark)
    return scan_source_trees(spark.read.parquet(f"{source_dir}/source_files.parquet"), spark.read.parquet(f"{source_dir}/licences.parquet"))
