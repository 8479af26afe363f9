"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text in one pass. Viterbi's
dynamic programme keeps, for each position, only the best score of a segmentation up to
there and its number of pieces. Ties go as in the tokenizer: of equally good pieces that
end at one position, the longest stays. With byte fallback, a letter outside the vocabulary
costs one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space, and begins every word
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log-probabilities from their frequency rank.

    The model's pieces are ordered by how early they were merged; a piece of rank r
    gets -log(r), as words do under Zipf's law. Control pieces are left out, and byte
    pieces too: they stand for letters outside the vocabulary, not for text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(ranked, 1)}


class Counter:
    """Counts pieces of texts under one unigram vocabulary, with or without byte fallback."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool = False):
        self.byte_fallback = byte_fallback
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # No piece has a space sign behind another letter, so words are segmented apart.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, tuple[int, bool, bool]] = {}

    def count(self, text: str | None) -> int:
        """Number of pieces in a whole text; null and empty texts have none.

        Without byte fallback, neighbouring unknown letters are one unknown piece, also
        across words.
        """
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        total, open_unknown = 0, False
        for part in self.parts(text):
            if part in self.known:
                n, starts, ends = self.known[part]
            else:
                n, starts, ends = self.segment(part)
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                self.known[part] = n, starts, ends
            total += n - (open_unknown and starts)
            open_unknown = ends
        return total

    def parts(self, text: str) -> list[str]:
        if not self.by_word:
            return [text]
        parts, spaces = [], ""
        for word in text.split(SPACE)[1:]:
            spaces += SPACE
            if word:
                parts.append(spaces + word)
                spaces = ""
        return parts + [spaces] if spaces else parts

    def segment(self, text: str) -> tuple[int, bool, bool]:
        """Pieces of the best segmentation, and whether it begins and ends with an unknown one.

        Bytes are known pieces.
        """
        size = len(text)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for at, piece in self.found.iter(text):
            ends[at].append(piece)  # longest first
        # Per position: best score, pieces, whether the first and the last are unknown.
        best: list[tuple[float, int, bool, bool]] = [(0.0, 0, False, False)]
        single = [any(n == 1 for n, _ in e) for e in ends]
        for at in range(size):
            top = None
            for n, score in ends[at]:
                before = best[at + 1 - n]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, before[2], False)
            if not single[at]:
                before = best[at]
                if top is None or before[0] + self.unknown > top[0]:
                    if self.byte_fallback:
                        top = (before[0] + self.unknown, before[1] + len(text[at].encode("utf-8", "surrogatepass")), False, False)
                    else:
                        top = (before[0] + self.unknown, before[1] + (not before[3]), before[2] or at == 0, True)
            best.append(top)
        return best[-1][1:]


COUNTERS: dict[int, Counter] = {}  # of this worker process, the newest only


def token_counts(text, pieces: dict[str, float], byte_fallback: bool = True):
    """Column with the number of tokens of each text.

    ``pieces`` is a tokenizer's vocabulary, so its size does not grow with the data.
    """
    key = hash((byte_fallback, *pieces.items()))

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        if key not in COUNTERS:
            COUNTERS.clear()
            COUNTERS[key] = Counter(pieces, byte_fallback)
        count = COUNTERS[key].count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return run(text)


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return docs.select("doc_id", token_counts(F.col("text"), pieces).alias("n_tokens"))
