"""From raw documents to training tokens: filter, remove near-duplicates, mix, encode.

Each stage is a function of (session, documents, source folder). All but the last return
documents with the same columns, so stages can be left out or reordered. Stages that use
Python workers bound the size of the session's Arrow batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from altimark.llm.bpe import VOCABULARY, encode_documents
from altimark.llm.mixing import mixed_documents
from altimark.llm.quality import drop_rejected
from altimark.llm.simhash import drop_near_duplicates
from altimark.llm.tables import small_batches, stored
from altimark.llm.toxicity import drop_toxic

def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    small_batches(spark)
    return drop_rejected(docs)


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model fitted on the folder's labels."""
    small_batches(spark)
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text that they decode to."""
    small_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(docs, vocabulary).select("doc_id", "source", "lang", "token_ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage is stored before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
