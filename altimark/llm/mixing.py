"""Mixing sources to target weights, in DataFrame operations only.

Each source gets a share of all words by its weight, but at most three times its own
size; what it cannot use is shared out again by weight. Documents lie in a random
order fixed by their ids, cut into blocks of similar size, several to a shard. A source is taken whole as often as its
target allows, and the rest of the target is a run of that order.

A splitting tree deals the blocks out to the output shards: every node draws half of
its blocks without replacement for its left child, which splits the sources' exact
block quotas as a multivariate hypergeometric draw, down to the shards. Each shard
then holds disjoint blocks in proportions close to the mix as a whole, and only needs
to be shuffled by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from altimark.llm.tables import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SUM_BITS = (8, 16)  # 256 to 65,536 sums a source to find where its words run out
SHARD_WORDS = 1 << 22
SHARD_BLOCKS = 64  # at least, of all sources together
SOURCE_BLOCKS = 8  # of each source in a shard, unless they would be tiny
TINY = 1 << 14  # blocks of this part of a shard are not cut further
CUTS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. Filling all
    sources at the same rate per weight, those that reach their limit first (the
    smallest limit per weight) stop there; the others share what is left.
    """
    every = Window.partitionBy()
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((n - 1) % len(weights) + 1).cast("int"))
    w = sizes.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    w = w.withColumn("full", F.col("cap") * sharing <= left * F.col("weight"))
    rest = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / F.greatest(open_weight, F.lit(1)))
    return w.select("source", "source_size", target.cast("double").alias("target"))


def block_of(ticket, bits):
    return F.call_function("shiftright", ticket, F.lit(63) - bits).cast("int")


def block_bits(levels: int, shard_words: int):
    """Column: into how many blocks, as a power of two, a source of ``source_size`` words is cut."""
    even = F.col("target") / (SOURCE_BLOCKS << levels)
    words = F.greatest(F.least(even, F.lit(shard_words / SHARD_BLOCKS)), F.lit(max(1.0, shard_words / TINY)))
    return F.ceil(F.log2(F.greatest(F.col("source_size") / words, F.lit(1.0)))).cast("int")


def next_cut(docs: DataFrame, wanted: DataFrame, bits: int) -> DataFrame:
    """How far along the order each source can be taken without exceeding ``words``.

    ``wanted(source, words, after, largest)`` asks for documents behind ticket ``after``
    of at most ``largest`` words. The block in which the words run out is found from
    block sums, and only that block is read document by document.
    """
    ask = wanted.withColumnRenamed("source", "asked")
    able = docs.join(ask, F.col("source").eqNullSafe(F.col("asked"))).drop("asked").where(
        (F.col("size") > 0) & (F.col("ticket") > F.col("after")) & (F.col("size") <= F.col("largest"))
    )
    run = Window.partitionBy("source").orderBy("block")
    blocks = able.groupBy("source", "block").agg(F.sum("size").alias("held"))
    blocks = blocks.withColumn("before", F.sum("held").over(run) - F.col("held"))
    ask2 = wanted.select(F.col("source").alias("asked"), "words")
    last = blocks.join(ask2, F.col("source").eqNullSafe(F.col("asked"))).where(F.col("before") <= F.col("words"))
    last = last.groupBy("asked").agg(F.max(F.struct("block", "before")).alias("at"))
    last = stored(last.select("asked", F.col("at.block").alias("at"), "at.before"), "last_blocks")
    inside = able.join(last, F.col("source").eqNullSafe(F.col("asked")) & (F.col("block") == F.col("at")))
    tickets = inside.groupBy("source", "ticket").agg(F.sum("size").alias("held"), F.first("before").alias("before"),
                                                     F.first("words").alias("words"))
    so_far = F.col("before") + F.sum("held").over(Window.partitionBy("source").orderBy("ticket"))
    fits = tickets.withColumn("so_far", so_far).where("so_far <= words").groupBy("source").agg(
        F.max("ticket").alias("ticket"), F.max("so_far").alias("got")
    ).withColumnRenamed("source", "fitting")
    first = F.shiftleft(F.col("at").cast("long"), 63 - bits) - 1
    return last.join(fits, F.col("asked").eqNullSafe(F.col("fitting")), "left").select(
        F.col("asked").alias("source"), F.coalesce("ticket", first).alias("upto"), F.coalesce("got", "before").alias("got")
    )


def mix_plan(docs: DataFrame, bits: int) -> DataFrame:
    """What the mix takes of each source from ``docs(source, size, ticket)``.

    Returns ``(source, source_size, target, passes, cuts)``. A document is taken
    ``passes`` times, and once more if it lies in one of ``cuts``.
    """
    docs = docs.withColumn("block", block_of(F.col("ticket"), F.lit(bits)))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(stored(sizes, "source_sizes")), "source_targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = sources.withColumn("passes", passes.cast("int"))
    wanted = plan.select(
        "source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("words"),
        F.lit(-1).cast("long").alias("after"), F.lit((1 << 63) - 1).alias("largest"),
    )
    # A long document at the end of a run is skipped, and shorter ones behind it fill the gap.
    for _ in range(CUTS):
        cut = stored(next_cut(docs, wanted, bits), "cuts").withColumnRenamed("source", "cut")
        wanted = wanted.join(cut, F.col("source").eqNullSafe(F.col("cut")), "left")
        piece = F.struct("after", F.coalesce("upto", "after").alias("upto"), "largest")
        so_far = F.concat("cuts", F.array(piece)) if "cuts" in wanted.columns else F.array(piece)
        left = F.col("words") - F.coalesce("got", F.lit(0))
        wanted = stored(wanted.select(
            "source", left.alias("words"), F.coalesce("upto", "after").alias("after"),
            F.floor(left).alias("largest"), so_far.alias("cuts"),
        ), "wanted")
    cuts = wanted.select(F.col("source").alias("cut"), "cuts")
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("cut"))).drop("cut")


def deal_blocks(plan: DataFrame, levels: int) -> DataFrame:
    """``(s, b, shards)``: the shards of each source's blocks, by a tree of ``levels`` splits.

    A block has one shard for each time that it may be drawn; blocks never drawn are left out.
    ``plan`` is that of :func:`mix_plan` with ``bits``, the number of blocks as a power of two.
    """
    last = F.call_function("shiftleft", F.lit(1), F.col("bits")) - 1
    blocks = plan.withColumn("block", F.explode(F.sequence(F.lit(0), last)))
    last_start = F.call_function("shiftleft", F.col("block").cast("long"), F.lit(63) - F.col("bits"))
    reached = F.exists("cuts", lambda c: c.upto >= last_start)
    draws = F.col("passes") + F.when(reached, 1).otherwise(0)
    units = blocks.where(draws > 0).select(
        "source", "block", F.explode(F.sequence(F.lit(1), draws)).alias("draw"), F.lit(0).alias("node")
    )
    for level in range(levels):
        node = Window.partitionBy("node")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(level), "source", "block", "draw"), "source", "block", "draw"))
        left = 2 * drawn <= F.count(F.lit(1)).over(node)
        units = units.withColumn("node", 2 * F.col("node") + F.when(left, 0).otherwise(1))
    dealt = units.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("draw", "node"))).alias("dealt"))
    return dealt.select(F.col("source").alias("s"), F.col("block").alias("b"), F.col("dealt.node").alias("shards"))


def mixed_rows(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(row, mix)`` for every document: all its columns in one, so that no name can clash, and the mix."""
    size = word_count(F.col("text"))
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "size"), 1)
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size")).withColumn("ticket", ticket)
    narrow = stored(keyed.select("source", "size", "ticket"), "document_sizes")
    words = narrow.agg(F.sum("size")).first()[0] or 0
    levels = math.ceil(math.log2(max(1, words / shard_words)))
    plan = mix_plan(narrow, min(max(levels, SUM_BITS[0]), SUM_BITS[1]))
    plan = stored(plan.withColumn("bits", block_bits(levels, shard_words)), "mix_plan")
    return with_plan(keyed, plan, stored(deal_blocks(plan, levels), "dealt_blocks"))


def with_plan(keyed: DataFrame, plan: DataFrame, dealt: DataFrame) -> DataFrame:
    ours = F.broadcast(plan.select(F.struct("*").alias("plan")))
    dealt = dealt.select(F.struct("*").alias("dealt"))
    same = F.col("source").eqNullSafe(F.col("dealt.s")) & (block_of(F.col("ticket"), F.col("plan.bits")) == F.col("dealt.b"))
    more = F.exists("plan.cuts", lambda c: (F.col("ticket") > c.after) & (F.col("ticket") <= c.upto)
                    & (F.col("size") <= c.largest) & (F.col("size") > 0))
    copies = F.col("plan.passes") + F.when(more, 1).otherwise(0)
    shards = F.slice(F.coalesce("dealt.shards", F.array().cast("array<int>")), F.lit(1), copies)
    planned = keyed.join(ours, F.col("source").eqNullSafe(F.col("plan.source"))).join(dealt, same, "left")
    return planned.select("row", F.struct("size", "plan.source_size", "plan.target", shards.alias("shards")).alias("mix"))


def mix_sources(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add a ``mix`` struct to every document: ``size``, ``source_size``, ``target`` and ``shards``.

    ``shards`` has one entry for each copy that the mix takes, naming its output shard;
    it is empty where the mix leaves the document out. Null or empty texts have size 0
    and follow their source's passes. Repeated rows are taken alike. A column already
    named ``mix`` is replaced. The order depends on ids and sizes alone, so reruns agree.
    """
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "mix"]
    return mixed_rows(docs, shard_words).select(*others, "mix")


def mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards",
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every copy taken, shard by shard, each shard in random order; columns unchanged."""
    copies = mixed_rows(docs).select("row", F.posexplode("mix.shards").alias("copy", "shard"))
    shuffled = F.xxhash64(F.lit("order"), "row.doc_id", "copy")
    return copies.repartition("shard").sortWithinPartitions("shard", shuffled).select("row.*")
