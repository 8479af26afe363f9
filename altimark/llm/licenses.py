"""License scans: which license applies to each file of a source tree.

A file's notices are its headers that name a license or reserve rights, each taken whole;
a licence file is all notice. Notices and license templates, short headers as well as full
license texts, become sparse TF-IDF vectors, and the template with the highest cosine is
the file's own license if it is close enough. A file without any notice inherits from the
nearest directory above it that has a license file.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altimark.llm.tables import stored

MIN_COSINE = 0.5
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
NOTICE = r"(?i)licen[cs]|copyright|spdx|rights\s+reserved|permission is hereby granted|redistribution and use"
COMMENT = re.compile(r"\s*(?:#+|//+|/\*+|\*+/?|;+|--+|%+|<!--)")
SENTENCE_END = re.compile(r"[.!?:]\W*$")

RESERVED = "LicenseRef-All-Rights-Reserved"
TEXTS = Path(__file__).with_name("license_texts")  # full texts, named by SPDX identifier

# Headers by which files name common licenses, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
     "for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
       f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
       "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
       "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
       f"{kind} Public License for more details.")
      for name, kind, version in (("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("LGPL-3.0", "Lesser General", "3"))),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    (RESERVED, "All rights reserved"),
    (RESERVED, "Copyright (c) All rights reserved"),
)


def all_templates() -> list[tuple[str, str]]:
    """``(license, text)`` of the short headers and the full license texts."""
    return [*TEMPLATES, *((p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt")))]


def headers(text: str) -> list[str]:
    """The whole headers of a text that hold a notice, each without its comment signs.

    Neighbouring comment lines belong together, other lines up to the end of a sentence or
    a blank line. Neighbouring pieces that each hold a notice are one header.
    """
    pieces: list[list[str]] = []
    ended, commented = True, False
    for line in text.split("\n"):
        sign = COMMENT.match(line)
        body = line[sign.end() :] if sign else line
        if not sign and not body.strip():
            ended = True
            continue
        if ended or commented != bool(sign):
            pieces.append([])
        pieces[-1].append(body)
        commented = bool(sign)
        ended = not sign and bool(SENTENCE_END.search(body))
    found: list[str] = []
    open_header = False
    for piece in map("\n".join, pieces):
        names = re.search(NOTICE, piece) is not None
        if names and open_header:
            found[-1] += "\n" + piece
        elif names:
            found.append(piece)
        open_header = names
    return found


def headers_of(text):
    """Column of the whole headers of each text."""

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([headers(t.as_py() or "") for t in texts], pa.list_(pa.string()))

    return run(text)


def words_of(text):
    """Lower-case words of a text; a hyphenated code such as ``by-nc`` stays one word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*[\p{L}\p{N}]|\p{N}"), F.lit(0))


def term_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, word, tf)`` from ``texts(*keys, notice)``, the frequency damped by its logarithm."""
    words = texts.select(*keys, F.explode(words_of(F.col("notice"))).alias("word"))
    return words.groupBy(*keys, "word").agg((1 + F.log(F.count(F.lit(1)))).alias("tf"))


def match_notices(found: DataFrame, templates=None, least: float = MIN_COSINE) -> DataFrame:
    """``(id, license, cosine)``: the closest template of each of ``found(id, notice)``, if close enough.

    Words are weighted by their rarity among templates and all notices, so words that
    every notice has count little. Only words of a template can add to a product.
    """
    templates = templates or all_templates()
    rows = [(i, name, text) for i, (name, text) in enumerate(templates)]
    known = found.sparkSession.createDataFrame(rows, "template int, license string, notice string")
    terms = stored(term_counts(found, "id"), "notice_terms")
    template_terms = stored(term_counts(known, "template", "license"), "template_terms")
    n = found.count() + len(rows)
    seen = terms.select("word").unionByName(template_terms.select("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weights = stored(seen.select("word", (1 + F.log(F.lit(float(n)) / F.col("df"))).alias("idf")), "term_weights")
    weighted = terms.join(weights, "word").select("id", "word", (F.col("tf") * F.col("idf")).alias("w"))
    sizes = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    theirs = template_terms.join(weights, "word").select("template", "license", "word", (F.col("tf") * F.col("idf")).alias("v"))
    lengths = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    products = weighted.join(F.broadcast(theirs), "word").groupBy("id", "template", "license").agg(
        F.sum(F.col("w") * F.col("v")).alias("product"))
    cosine = F.col("product") / (F.col("size") * F.col("length"))
    scored = products.join(sizes, "id").join(lengths, "template").withColumn("cosine", cosine)
    best = scored.where(F.col("cosine") >= least).groupBy("id").agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
    return best.select("id", "best.license", (-F.col("best.far")).alias("cosine"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, cosine, inherited_from)`` for every row of ``files(path, text)``.

    A file with several notices takes the closest match, ties by name. ``inherited_from``
    is the directory whose licence file applies to a file without a notice of its own.
    Files with neither, null texts among them, have a null license, and so have files whose
    notice is like no template; a null path can have a notice but inherits nothing.
    Repeated rows stay.
    """
    rows = files.select("path", F.xxhash64("text").alias("content"), "text")
    whole = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False)) & (F.trim("text") != "")
    noticed = rows.where(F.col("text").rlike(NOTICE))
    # A notice may follow other text without a break; its line counts if no whole header matches.
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE))
    parts = noticed.select("path", "content", F.lit(0).alias("rank"), F.explode(headers_of("text")).alias("notice")).unionByName(
        noticed.select("path", "content", F.lit(1).alias("rank"), F.explode(lines).alias("notice"))).unionByName(
        rows.where(whole).select("path", "content", F.lit(0).alias("rank"), F.col("text").alias("notice")))
    parts = stored(parts.withColumn("id", F.md5("notice")), "notices")
    matched = stored(match_notices(parts.groupBy("id").agg(F.first("notice").alias("notice"))), "matched_notices")
    closest = F.min(F.when(F.col("license").isNotNull(), F.struct("rank", (-F.col("cosine")).alias("far"), "license")))
    own = parts.drop("notice").join(matched, "id", "left").groupBy("path", "content").agg(closest.alias("own"))
    own = own.select(F.col("path").alias("p"), F.col("content").alias("c"), "own.license", (-F.col("own.far")).alias("cosine"),
                     F.lit(True).alias("noticed"))
    same = F.col("path").eqNullSafe(F.col("p")) & F.col("content").eqNullSafe(F.col("c"))
    named = rows.select("path", "content").join(own, same, "left").drop("p", "c")
    named = stored(named.withColumn("noticed", F.coalesce("noticed", F.lit(False))), "own_licenses")
    return inherit(named).select("path", "license", "cosine", "inherited_from")


def inherit(named: DataFrame) -> DataFrame:
    """Fill the licenses of files without a notice from the nearest licence file above, by joins on directory paths."""
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    holders = named.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
    holders = stored(holders.groupBy(folder.alias("above")).agg(F.min("license").alias("given")), "licensed_folders")
    free = F.col("license").isNull() & ~F.col("noticed")
    open_folders = named.where(free & F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    nearest = open_folders.withColumn("above", F.explode(above)).join(holders, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above"), "above", "given")).alias("near"))
    nearest = stored(nearest.select("folder", F.col("near.above").alias("inherited_from"), "near.given"), "inherited")
    filled = named.withColumn("folder", F.when(free, folder)).join(nearest, "folder", "left")
    return filled.withColumn("license", F.coalesce("license", "given"))
