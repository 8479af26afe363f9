"""Near-duplicate documents by SimHash.

Every text becomes a 64-bit fingerprint: each word shingle is hashed, and a bit is
set if it is set in over half of the hashes. Two fingerprints link if they differ in
at most four bits; linked texts form components.

Four differing bits touch at most four of the eight byte positions, so linked
fingerprints share at least four positional bytes. The inverted index therefore files
each distinct fingerprint under byte values at sets of three positions, chosen so that
any four positions contain one of the sets: every link meets in some posting list.
Inside a list the shared positional bytes of each pair are tallied, pairs below four are
dropped, and the rest are verified by their differing bits.

Exact copies share a fingerprint and enter the index once. A posting list beyond
``BLOCK`` fingerprints is split, and each pair of its parts is one unit of work, so no
task holds an unbounded list. A unit returns a chain through each group that it finds
linked, not all pairs of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from altimark.llm.components import connected_components
from altimark.llm.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 1024
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BYTES = 8


def position_sets(shared: int = BYTES - MAX_BITS) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` positions contain one of them.

    The positions are dealt into three rings of near-equal size. By the pigeonhole
    principle four positions have three in one ring, or two in one ring and one in
    the next: exactly these sets are listed.
    """
    size = shared - 1
    if size != 3:
        raise ValueError("the position sets are built for four shared bytes")
    ring = [p * 3 // BYTES for p in range(BYTES)]
    return [
        s for s in combinations(range(BYTES), size)
        if len(k := sorted(ring[p] for p in s)) and (k[0] == k[2] or (k[0] == k[1] and k[2] == (k[0] + 1) % 3)
                                                     or (k[1] == k[2] and k[0] == (k[1] + 1) % 3))
    ]


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one whole text; texts without words get 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = min(width, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in spans), np.uint64, len(words) - last)
    # Bits are counted in slices, so that the unpacked bits of a very long text stay small.
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(text, width: int = SHINGLE_WORDS):
    """Column of fingerprints, as signed 64-bit integers."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return run(text)


def linked_chains(values: np.ndarray, parts: np.ndarray | None = None, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Pairs that connect every group of linked fingerprints in ``values``.

    Walks each group breadth first: a fingerprint is compared with those not yet
    reached, first by shared positional bytes, then by differing bits.
    """
    rest, pairs = values, []
    while len(rest) > 1:
        group, queue, rest = [rest[0]], [rest[0]], rest[1:]
        while queue and len(rest):
            apart = rest ^ queue.pop()
            tally = BYTES - np.count_nonzero(apart.view(np.uint8).reshape(-1, BYTES), axis=1)
            near = (tally >= BYTES - max_bits) & (np.bitwise_count(apart) <= max_bits)
            if near.any():
                queue.extend(rest[near])
                group.extend(rest[near])
                rest = rest[~near]
        pairs.extend(zip(group, group[1:], strict=False))
    return pairs


def link_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Linked pairs of each unit; a unit's rows follow each other, perhaps over several batches."""
    held = None
    for batch in batches:
        frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = frame[["list", "part"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        done = cuts[-1] if len(cuts) else 0
        held = frame.iloc[done:]
        yield pairs_of(frame.fp.to_numpy()[:done], cuts[:-1])
    if held is not None:
        yield pairs_of(held.fp.to_numpy(), np.array([], np.int64))


def pairs_of(fps: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
    bounds = np.concatenate(([0], cuts, [len(fps)])).astype(np.int64)
    several = np.flatnonzero(np.diff(bounds) > 1)
    values = fps.astype(np.int64).view(np.uint64)
    pairs = [p for i in several for p in linked_chains(values[bounds[i] : bounds[i + 1]])]
    ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints ``fp`` within four bits."""
    lists = []
    for i, positions in enumerate(position_sets()):
        mask = sum(0xFF << (8 * p) for p in positions)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        lists.append(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed))))
    posted = distinct.select("fp", F.explode(F.array(*lists)).alias("list"))
    # Lists longer than a block are split by a hash of the fingerprint; part (i, j) of the
    # triangle compares blocks i and j, so each member goes to as many units as there are blocks.
    sizes = posted.groupBy("list").count().where(F.col("count") > BLOCK)
    long_lists = stored(sizes.select("list", F.ceil(F.col("count") / BLOCK).alias("blocks")), "long_lists")
    block = F.pmod(F.xxhash64(F.lit("block"), "fp"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (
        posted.join(long_lists, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block).withColumn("other", other)
        .select("fp", "list", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("part"))
    )
    return (
        units.repartition("list", "part").sortWithinPartitions("list", "part", "fp")
        .mapInPandas(link_lists, "a long, b long").distinct()
    )


def components_of(prints: DataFrame) -> DataFrame:
    """``(fp, first, component, chosen)`` for every distinct fingerprint of ``prints(id, fp)``.

    ``first`` is the smallest id with that fingerprint, ``component`` the smallest id of
    its component; one fingerprint of each component is ``chosen`` to stand for it.
    """
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct_fingerprints")
    labels = connected_components(link_fingerprints(distinct.select("fp"))).withColumnRenamed("node", "fp")
    grouped = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    grouped = stored(grouped, "labelled_fingerprints")
    top = F.min(F.struct(F.col("first").isNull(), "first", "fp")).alias("top")
    names = stored(grouped.groupBy("label").agg(top), "component_names")
    return grouped.join(names, "label").select(
        "fp", "first", F.col("top.first").alias("component"), (F.col("fp") == F.col("top.fp")).alias("chosen")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp, component)`` of every document; the component is named by its smallest id.

    Null and empty texts get fingerprint 0 and link like any other. Repeated rows stay
    and share a component. Rows without an id take part, but never name a component
    unless all its rows lack one. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp")), "fingerprints")
    return prints.join(components_of(prints).select("fp", "component"), "fp").select("id", "fp", "component")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, columns unchanged.

    Repeated rows of that document are dropped as well. A component whose rows all lack
    an id keeps one of them.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), fingerprints(F.col("text")).alias("fp"))
    marked = stored(rows, "fingerprinted_documents")
    kept = components_of(marked.select("id", "fp")).where("chosen").select(F.col("fp").alias("kept"), "first")
    same = (F.col("fp") == F.col("kept")) & F.col("id").eqNullSafe(F.col("first"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["fp"]).select("row.*")
