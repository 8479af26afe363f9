"""Token ids of a corpus as ORC files that training jobs read in pieces.

Documents are dealt to parts by ranges of ``doc_id``, so the parts in order, each read from
its start, hold the whole corpus in ascending order. A part is one file; its rows are
documents with their ids as an integer list. ORC writes integers run-length encoded, in
stripes that separate tasks can read, with an index entry for every few thousand rows and
a Bloom filter on ``doc_id`` in each, so a search for single documents skips the rest. A
small table beside the files says how many tokens stand before each part.

Texts are split and merged by ``tiktoken`` with the vocabulary and ids of a ``tokenizers``
file, four times faster than that library. Where its splitter gives up, on white space of
hundreds of thousands of characters, the ``tokenizers`` library encodes the text itself.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from altimark.llm.bpe import byte_letters
from altimark.sources.store import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
TEXTS_AT_ONCE = 512
# How a byte-level vocabulary without a splitter of its own cuts texts.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class TextEncoder:
    """Token ids of texts under a byte-level BPE file whose ids follow its merge order.

    The strings of special tokens become those tokens, as in the ``tokenizers`` library.
    """

    def __init__(self, source: str):
        spec, byte_of = json.loads(source), {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.quick = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.source, self.thorough = source, None

    def encode(self, text: str | None) -> list[int]:
        try:
            return self.quick.encode(text or "", allowed_special="all")
        except ValueError:
            self.thorough = self.thorough or Tokenizer.from_str(self.source)
            return self.thorough.encode(text, add_special_tokens=False).ids


@lru_cache(1)
def encoder_of(source: str) -> TextEncoder:
    """The encoder of a vocabulary; a worker process keeps it for its next tasks."""
    return TextEncoder(source)


def encode_part(vocabulary, end_id: int, schema: pa.Schema):
    """Function from one part's documents, in order, to the rows of its file."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder_of(vocabulary.value).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.array([*encode(text.as_py()), end_id], np.int32) for text in some["text"]]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    some["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(start + ends[:-1]),
                    pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids)),
                ], schema=schema)
                start += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` into a new folder of ORC files, in ascending ``doc_id`` order.

    Each document ends with ``end_id``. Null and empty texts are that id alone. Rows without
    a ``doc_id`` come first; rows that share one stand side by side, ordered by a hash of the
    text. Other columns are left out. An empty table gives a folder that reads as empty.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]
    # The first rows of a table tell Arrow's type for the ids.
    id_type = rows.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    schema = pa.schema([("doc_id", id_type), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                        ("token_ids", pa.list_(pa.int32()))])
    encoded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        encode_part(vocabulary, end_id, schema),
        f"doc_id {doc_id}, part int, part_start long, n_tokens long, token_ids array<int>",
    )
    encoded.write.options(**ORC_OPTIONS).orc(f"{path}/documents")
    sizes = spark.read.schema("part int, n_tokens long").orc(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes.select("part", before.alias("tokens_before")).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, token_ids)`` of a folder; ``start`` counts the ids of all documents before.

    Filters on ``doc_id`` reach the files' indexes and Bloom filters. Nothing is shuffled:
    the table of parts, one row for each file, is sent to every task.
    """
    parts = spark.read.schema("part int, tokens_before long").orc(f"{path}/parts")
    rows = spark.read.orc(f"{path}/documents").join(F.broadcast(parts), "part")
    return rows.select("doc_id", (F.col("tokens_before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian 32-bit integers."""
    ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from the files."""
    path = scratch_path(spark, "token_files")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32"))
