"""Token counts under a unigram vocabulary given as a table.

Words are cut apart at white space. An Aho-Corasick automaton finds the vocabulary's pieces
in a word, and a dynamic programme keeps for each position only the best score up to there
with its numbers of parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.llm.tables import small_batches, small_rows

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MAX_PIECES = 2_000_000
# Letters of words whose counts a task remembers; longer words are counted anew.
REMEMBERED_LETTERS, LONGEST_REMEMBERED = 4_000_000, 100


class WordCounter:
    """Counts the parts of the best segmentation of words."""

    def __init__(self, pieces: dict[str, float]):
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.single = {p for p in pieces if len(p) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.remembered: dict[str, tuple[int, int]] = {}
        self.letters = 0

    def text(self, text: str | None) -> tuple[int, int]:
        """Parts and unknown letters of a whole text."""
        tokens = unknown = 0
        for word in (text or "").split():
            found = self.remembered.get(word)
            if found is None:
                found = self.word(WORD_START + word)
                if len(word) <= LONGEST_REMEMBERED:
                    if self.letters > REMEMBERED_LETTERS:
                        self.remembered.clear()
                        self.letters = 0
                    self.remembered[word] = found
                    self.letters += len(word)
            tokens += found[0]
            unknown += found[1]
        return tokens, unknown

    def word(self, word: str) -> tuple[int, int]:
        # Per position: the score, then the parts and the unknown letters, both negative so that more is better.
        best: list[tuple[float, int, int] | None] = [(0.0, 0, 0)] + [None] * len(word)

        def letters_up_to(end: int) -> None:
            """Positions where no piece ends are reached by an unknown letter."""
            nonlocal done
            while done < end:
                if word[done] not in self.single:
                    score, parts, unknown = best[done]
                    by_letter = (score + self.unknown, parts - 1, unknown - 1)
                    best[done + 1] = max(best[done + 1], by_letter) if best[done + 1] else by_letter
                done += 1

        done = 0
        for last, (size, score) in self.pieces.iter(word) if len(self.pieces) else ():
            letters_up_to(last)
            before = best[last + 1 - size]
            by_piece = (before[0] + score, before[1] - 1, before[2])
            if best[last + 1] is None or by_piece > best[last + 1]:
                best[last + 1] = by_piece
        letters_up_to(len(word))
        return -best[-1][1], -best[-1][2]


def count_tokens(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(doc_id, tokens, unknown)`` of every row of ``docs(doc_id, text)``.

    Each word, with ``▁`` in front, is cut into the pieces of ``vocabulary(piece, score)``
    whose scores add up to the most; ties go to the fewest parts, then to the fewest unknown
    letters. A letter that is no piece may be a part too, at 10 less than the lowest score.
    Of a repeated piece the highest score counts; null and empty pieces and null scores are
    left out. Null and blank texts have no tokens. Other columns of ``docs`` are ignored.
    """
    usable = vocabulary.where((F.col("piece") != "") & F.col("score").isNotNull())
    rows = small_rows(usable.groupBy("piece").agg(F.max("score").alias("score")), MAX_PIECES)
    pieces = {r["piece"]: r["score"] for r in rows}

    @F.arrow_udf("struct<tokens: bigint, unknown: bigint>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = WordCounter(pieces)
        for texts in batches:
            found = [counter.text(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["tokens", "unknown"])

    return docs.select("doc_id", counts("text").alias("counts")).select("doc_id", "counts.tokens", "counts.unknown")


def vocabulary_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under the vocabulary stored beside the documents."""
    small_batches(spark)
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/unigram_vocab.parquet"))
