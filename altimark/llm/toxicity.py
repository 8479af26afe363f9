"""Toxicity scores: gradient-boosted trees over a few dense text features, calibrated.

The lexicon is learned from labelled training texts: words and word stems that occur far
more often in toxic ones. The trees see how dense such terms are, how close they stand
to a second-person pronoun, and the rates of capitals, punctuation and obfuscated words;
no word itself, label, source or id. Isotonic regression on texts that the trees did not
see turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.llm.tables import stored

THRESHOLD = 0.3
MAX_LABELLED = 20_000  # labelled rows that the model is fitted on
LEXICON_TERMS = 2_000
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 8.0
STEM_LETTERS = (4, 5, 6)
NEAR_WORDS = 6

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ya u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand for a letter in disguised words.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")
DISGUISED = regex.compile(r"\p{L}[\d@$!*._-]+\p{L}")
FEATURES = (
    "term_density", "term_share_toxic", "stem_density", "near_second_person", "capitals", "punctuation", "exclamations",
    "obfuscated",
)


def plain(word: str) -> str:
    """A lower-case word without its punctuation, disguises undone."""
    if word.isalpha():
        return word
    word = word.strip(".,;:!?\"'()[]*«»¿¡-_")
    if word.isalpha() or not DISGUISED.search(word):
        return word
    return "".join(filter(str.isalpha, word.translate(DISGUISES)))


def terms(word: str) -> Iterator[str]:
    """What the lexicon may hold of a word: itself and its beginnings, marked by a ``*``."""
    yield word
    for n in STEM_LETTERS:
        if len(word) > n:
            yield word[:n] + "*"


def features(text: str | None, lexicon: frozenset[str], heads: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES``, all rates, for one whole text; zeros for an empty one.

    ``heads`` has the first letters of all lexicon terms and skips most words early.
    """
    text = text or ""
    words = text.lower().split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, whole, stems, near = len(words), 0, 0, 0
    odd = [i for i, w in enumerate(words) if w[:3] in heads or not w.isalpha()]
    obfuscated = 0
    for i in odd:
        word = plain(words[i])
        obfuscated += not words[i].isalpha() and bool(DISGUISED.search(words[i]))
        if word[:3] not in heads:
            continue
        hits = [t for t in terms(word) if t in lexicon]
        if hits:
            whole += hits[0] == word
            stems += hits[-1].endswith("*")
            around = words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]
            near += not SECOND_PERSON.isdisjoint(around)
    hits = max(whole, stems)
    return (
        100 * whole / n, float(min(hits, 3)), 100 * stems / n, near / n, sum(map(str.isupper, text)) / len(text),
        sum(map(text.count, ".,;:!?")) / len(text), text.count("!") / len(text), obfuscated / n,
    )


def feature_column(text, lexicon: list[str]):
    known, heads = frozenset(lexicon), frozenset(t.rstrip("*")[:3] for t in lexicon)

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), known, heads) for t in texts], pa.list_(pa.float64()))

    return run(text)


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Terms of ``texts(text, toxic)`` found in toxic texts far above their share, at most 2,000."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(batch.text, batch.toxic, strict=True):
                for term in {t for w in set((text or "").lower().split()) for t in terms(plain(w)) if len(t) > 2}:
                    found.setdefault(term, [0, 0])[int(toxic)] += 1
            yield pd.DataFrame([(t, *n) for t, n in found.items()], columns=["term", "clean", "toxic"])

    counts = texts.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).where(F.col("toxic") >= MIN_TOXIC_TEXTS)
    n = texts.agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).first()
    lift = (F.col("toxic") / max(n.toxic or 0, 1)) / ((F.col("clean") + 1) / max(n.clean or 0, 1))
    strong = counts.withColumn("lift", lift).where(F.col("lift") >= MIN_LIFT)
    return [r.term for r in strong.orderBy(F.desc("lift"), "term").limit(LEXICON_TERMS).collect()]


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on ``texts(doc_id, text, toxic)``."""

    def __init__(self, texts: DataFrame):
        # A fifth calibrates, a fifth fits the trees on texts unknown to the lexicon's counts.
        part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))
        texts = texts.withColumn("part", part)
        self.lexicon = learn_lexicon(texts.where("part < 2").select("text", "toxic"))
        rows = self.assemble(texts.where("part >= 2")).select("part", "features", F.col("toxic").cast("double"))
        rows = stored(rows.withColumn("features", vector_to_array("features")), "toxicity_features")
        rows = self.vectors(rows.withColumnRenamed("features", "_values"))
        kinds = rows.where("part < 4").agg(F.countDistinct("toxic")).first()[0]
        self.trees = self.scale = None
        if kinds == 2:
            trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=12, maxDepth=3, seed=7)
            self.trees = trees.fit(rows.where("part < 4"))
            margins = self.trees.transform(rows.where("part = 4")).select("toxic", self.margin().alias("margin"))
            if not margins.isEmpty():
                self.scale = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(margins)

    @staticmethod
    def margin():
        return vector_to_array("probability")[1]

    @staticmethod
    def vectors(rows: DataFrame) -> DataFrame:
        named = rows.select("*", *[F.col("_values")[i].alias(f"_f{i}") for i in range(len(FEATURES))])
        made = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(FEATURES))], outputCol="features").transform(named)
        return made.drop("_values", *[f"_f{i}" for i in range(len(FEATURES))])

    def assemble(self, texts: DataFrame) -> DataFrame:
        return self.vectors(texts.withColumn("_values", feature_column(F.col("text"), self.lexicon)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, 0 to 1. Without examples of both kinds to learn from, every score is 0."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(0.0))
        own = docs.select(F.struct("*").alias("_doc"), "text")
        scored = self.trees.transform(self.assemble(own)).withColumn("margin", self.margin())
        if self.scale is not None:
            scored = self.scale.transform(scored.drop("prediction")).withColumnRenamed("prediction", "margin_scaled")
            scored = scored.withColumn("margin", F.col("margin_scaled"))
        kept = [c for c in docs.columns if c != "score"]
        value = F.least(F.greatest(F.coalesce("margin", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
        return scored.select(*[F.col("_doc")[c].alias(c) for c in kept], value.alias("score"))


def held_out(doc_id):
    """A quarter of the documents, by a checksum of their id, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """Up to ``max_rows`` labelled training texts, in an order fixed by their ids.

    The bound makes the labels small enough to send to every executor, so the
    documents are read once and not shuffled.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled_texts")


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and decision for every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = ToxicityModel(training_texts(docs, labels)).score(docs)
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below the threshold, with their columns unchanged."""
    numbered = docs.select(F.struct("*").alias("_row"), "text")
    scored = ToxicityModel(training_texts(docs, labels)).score(numbered)
    return scored.where(F.col("score") < THRESHOLD).select("_row.*")
