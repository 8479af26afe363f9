"""Exact top-k search by inner product over M-trees.

Vectors are dealt into shards of bounded size, and each shard becomes an M-tree: pages of
entries, each with a routing vector, the radius that covers everything below it and its
distance to the parent's routing vector. For a query q and a ball around c with radius r,
no inner product exceeds q.c + |q| r. A query visits the pages best bound first and stops
when no bound reaches its k-th best score. The stored parent distance d gives the weaker
bound q.p + |q| (d + r) from the parent's product alone, so many routing vectors are never
compared with the query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from altimark.llm.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 512
PAGE_ROWS = 128
FANOUT = 16
SCALE = 1024
SLACK = 1e-6  # relative, for rounding in distances; scores themselves are exact


@dataclass
class Page:
    """A metric node: a leaf has rows, an inner page has children with their bounds."""

    rows: np.ndarray | None
    to_parent: np.ndarray  # distances of the rows or of the children's centres to this page's centre
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None
    children: list[Page] | None = None


def build(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Page:
    """M-tree page over ``rows``; children gather around rows spread over the page."""
    far = np.linalg.norm(vectors[rows] - centre, axis=1)
    if len(rows) <= PAGE_ROWS:
        order = np.argsort(far, kind="stable")[::-1]
        return Page(rows[order], far[order])
    seeds = rows[np.argsort(far, kind="stable")[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
    gaps = (vectors[seeds] ** 2).sum(axis=1) - 2 * vectors[rows] @ vectors[seeds].T
    nearest = gaps.argmin(axis=1)
    if np.bincount(nearest, minlength=FANOUT).max() > len(rows) * 0.9:  # copies of one vector: deal them out
        nearest = np.arange(len(rows)) % FANOUT
    parts = [rows[nearest == i] for i in range(FANOUT) if (nearest == i).any()]
    centres = np.stack([vectors[p].mean(axis=0) for p in parts])
    radii = np.array([np.linalg.norm(vectors[p] - c, axis=1).max() for p, c in zip(parts, centres, strict=True)])
    children = [build(vectors, p, c) for p, c in zip(parts, centres, strict=True)]
    return Page(None, np.linalg.norm(centres - centre, axis=1), centres, radii, children)


def search(
    tree: Page, centre: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, floor: int | None,
) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, -id)`` for one query; ``floor`` is a score known to be reached k times."""
    length = float(np.sqrt(float(query @ query)))
    best: list[tuple[int, int]] = []
    limit = -np.inf if floor is None else float(floor)
    queue = [(-np.inf, 0, tree, float(query @ centre))]
    serial = 0
    while queue:
        bound, _, page, product = heapq.heappop(queue)
        if -bound < limit:
            break
        slack = SLACK * (1 + length * length + abs(product))
        if page.rows is not None:
            # Rows lie by falling distance from the centre, so those that can reach the limit come first.
            n = int(np.count_nonzero(product + length * page.to_parent + slack >= limit))
            rows = page.rows[:n]
            for score, row in zip((vectors[rows] @ query).tolist(), rows.tolist(), strict=True):
                if score >= limit and ids[row] != own:
                    entry = (int(score), -int(ids[row]))
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                limit = max(limit, float(best[0][0]))
            continue
        near = np.flatnonzero(product + length * (page.to_parent + page.radii) + slack >= limit)
        products = page.centres[near] @ query
        for i, p in zip(near.tolist(), products.tolist(), strict=True):
            reach = p + length * page.radii[i] + slack
            if reach >= limit:
                serial += 1
                heapq.heappush(queue, (-reach, serial, page.children[i], p))
    return best


def search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best rows of one shard for a block of queries."""
    found = []
    if len(shard) and len(queries):
        vectors = np.stack(shard.vector.to_numpy()).astype(np.float64)
        ids = shard.vec_id.to_numpy()
        centre = vectors.mean(axis=0)
        tree = build(vectors, np.arange(len(vectors)), centre)
        for own, vector, floor in zip(queries.query_id, queries.vector, queries.floor, strict=True):
            query = np.asarray(vector, np.float64)
            known = None if pd.isna(floor) else int(floor)
            found += [(own, -i, s) for s, i in search(tree, centre, vectors, ids, query, own, k, known)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` with components floor(1024 x); incomplete vectors are left out.

    Scores are exact while every product of two vectors' lengths stays under 2**53.
    Rows sharing an id count as one vector, the smallest by components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    return kept.select("vec_id", vector.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of every query.

    ``vectors(vec_id, vector)`` are searched for ``queries(vec_id, vector)``; a query's own
    row is no candidate, ties go to the smaller id, and vectors of another dimension do
    not compare. Every query first searches one shard; the k-th best score found there is
    the limit that the other shards have to reach.
    """
    vectors = stored(vectors.withColumn("size", F.size("vector")), "vectors")
    counts = vectors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    counts = stored(counts, "shard_counts")
    block = F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), F.col("shards")).cast("int")
    dealt = vectors.join(F.broadcast(counts), "size").select("vec_id", "vector", "size", "shards", block.alias("shard"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("size"))
    asked = asked.join(F.broadcast(counts), "size")
    total = queries.count()
    blocks = max(1, -(-total // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "query_id"), F.lit(blocks)).cast("int"))
    # A query block meets a shard as a whole, so shards are copied once for each block.
    shards = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]

    def best_in(shard_rows: DataFrame, query_rows: DataFrame) -> DataFrame:
        left = shard_rows.select(*keys, "vec_id", "vector").groupBy(*keys)
        right = query_rows.select(*keys, "query_id", "vector", "floor").groupBy(*keys)
        return left.cogroup(right).applyInPandas(
            lambda s, q: search_shard(s, q, k), "query_id long, vec_id long, score long"
        )

    home = F.pmod(F.col("block"), F.col("shards")).cast("int")
    first = stored(best_in(shards.where(home == F.col("shard")),
                           asked.withColumn("shard", home).withColumn("floor", F.lit(None).cast("long"))), "first_scores")
    reached = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("floor"))
    reached = reached.select("query_id", F.when(F.col("n") >= k, F.col("floor")).alias("floor"))
    rest = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where(home != F.col("shard"))
    others = best_in(shards.where(home != F.col("shard")), rest.join(reached, "query_id", "left"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet")), "whole_vectors")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
