"""Quality rules: basic text counts and compression bands.

Repetitive text compresses far better than prose of its length and random text
(encoded data, keys, noise) far worse. Each document is compressed whole and in
chunks of one size; the accepted band of ratios rises with the length, because a
compressor finds more to reuse in longer text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
MAX_REPEATED_SHARE = 30  # per cent of the words
WINDOW = 8

# Accepted uncompressed/compressed ratios: (from this many bytes, lowest, highest).
# The limits lie just outside the ratios of texts labelled clean, in four languages; from
# 65,536 bytes on, outside those of such texts joined together.
BANDS = (
    (0, 1.0, 1.4),
    (128, 1.0, 1.6),
    (181, 1.1, 1.65),
    (256, 1.2, 1.75),
    (362, 1.3, 1.9),
    (512, 1.4, 1.95),
    (724, 1.5, 2.07),
    (1024, 1.6, 2.1),
    (1448, 1.7, 2.2),
    (2048, 1.75, 2.22),
    (2896, 1.85, 2.27),
    (4096, 1.9, 2.33),
    (5792, 2.0, 2.4),
    (8192, 2.1, 2.45),
    (11585, 2.15, 2.48),
    (16384, 2.2, 2.5),
    (23170, 2.2, 2.55),
    (32768, 2.25, 2.6),
    (46340, 2.3, 2.65),
    (65536, 2.3, 2.75),
    (262144, 2.3, 2.9),
)
CHUNK_BYTES = 4096
ZSTD_LEVEL = 3

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, in_band boolean, n_chunks long, n_odd_chunks long"
)
ARROW_KINDS = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


def repeated_words(words: Sequence[bytes], width: int = WINDOW) -> int:
    """How many words lie in a ``width``-word window that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    likely = np.zeros(n, bool)
    likely[order[1:][same]] = True
    likely[order[:-1][same]] = True
    starts = np.flatnonzero(likely).tolist()
    # Equal keys only propose windows; the words themselves decide.
    found = Counter(tuple(words[i : i + width]) for i in starts)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in starts:
        if found[tuple(words[i : i + width])] > 1:
            edges[i] += 1
            edges[i + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def duplicate_lines(text: str) -> int:
    seen: set[str] = set()
    n = 0
    for line in text.split("\n"):
        if line in seen:
            n += 1
        elif line.strip(WORD_SPACE):
            seen.add(line)
    return n


def in_band(n_bytes: int, ratio: float, bands=BANDS) -> bool:
    _, low, high = max(b for b in bands if b[0] <= n_bytes)
    return low <= ratio <= high


def measure(text: str | None, zstd: zstandard.ZstdCompressor, bands=BANDS, chunk: int = CHUNK_BYTES) -> tuple:
    """The columns of ``MEASURES`` for one whole text; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at exactly space, tab, \n, \v, \f and \r

    def ratio(part: bytes) -> float:
        return len(part) / len(zstd.compress(part)) if part else 1.0

    whole = ratio(raw)
    starts = list(range(0, len(raw) - chunk + 1, chunk))
    if starts and len(raw) % chunk:
        starts.append(len(raw) - chunk)  # the rest, filled up with the text before it
    chunks = [raw[i : i + chunk] for i in starts]
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_SPACE)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        repeated_words(words),
        whole,
        in_band(len(raw), whole, bands),
        len(chunks),
        sum(not in_band(chunk, ratio(c), bands) for c in chunks),
    )


def text_measures(text, bands=BANDS, chunk: int = CHUNK_BYTES):
    """Column of measures (a struct) for a text column."""

    @F.arrow_udf(MEASURES)
    def run(texts: pa.Array) -> pa.Array:
        zstd = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        rows = [measure(t.as_py(), zstd, bands, chunk) for t in texts]
        names, kinds = zip(*(f.split() for f in MEASURES.split(", ")), strict=True)
        columns = list(zip(*rows, strict=True)) or [[] for _ in names]
        return pa.StructArray.from_arrays(
            [pa.array(c, ARROW_KINDS[k]) for c, k in zip(columns, kinds, strict=True)], names
        )

    return run(text)


def judge_quality(docs: DataFrame, text_col: str = "text", bands=BANDS, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Add a ``quality`` struct to every document: the measures and two decisions.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated
    windows. ``kept``: the base rules hold, the ratio of the whole text lies in the
    band of its length, and fewer than half of its chunks lie outside theirs. The last
    chunk ends with the text; texts shorter than a chunk have none.

    Null and empty texts have no words, so they fail the base rules. A column
    already named ``quality`` is replaced; all others and repeated rows stay.
    """
    m = F.col("m")
    base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_SHARE * m.n_words)
    kept = ~base_failed & m.in_band & ((m.n_chunks == 0) | (2 * m.n_odd_chunks < m.n_chunks))
    # The row in one column, so no name of its own can clash.
    measured = docs.select(F.struct("*").alias("row"), text_measures(F.col(text_col), bands, chunk).alias("m"))
    return measured.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"],
        F.struct("m.*", base_failed.alias("base_failed"), kept.alias("kept")).alias("quality"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and the keep decision of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    return judge_quality(docs.select(F.struct("*").alias("row"), "text")).where("quality.kept").select("row.*")
