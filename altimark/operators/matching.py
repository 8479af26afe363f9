"""Similarity and rule joins written as equi-joins.

No join here compares every candidate with every target. Containment is found
by joining on the substrings of one side; character-set similarity by joining
on the character sets' deletion variants (every set reachable by removing up
to a quarter of its characters), which two sets with Jaccard index of at least
0.75 always share: their intersection. Sets too large for variants meet
through prefix filtering instead. Candidate pairs are then scored exactly, so
the result is the same as comparing all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from altimark.functions.text import col_of


# Largest character set matched through deletion variants; larger ones use prefix filtering.
VARIANT_SET_LIMIT = 16


def substrings(c: str | Column) -> Column:
    """Array of every substring of a string, the empty string included."""
    s = col_of(c)
    n = F.length(s)
    inner = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.sequence(i, F.greatest(n, F.lit(1))),
            lambda j: F.substring(s, i, j - i + 1),
        ),
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(inner)))


def char_set(c: str | Column) -> Column:
    """Sorted distinct characters of a string; the empty string gives an empty array."""
    return F.array_sort(F.array_distinct(F.filter(F.split(col_of(c), ""), lambda x: x != "")))


def deletion_variants(chars: str | Column, max_deletions: Column) -> Column:
    """Every non-empty set obtained by removing at most ``max_deletions`` members, as concatenated text."""
    start = F.array(F.struct(F.lit("").alias("s"), F.lit(0).alias("d")))

    def step(acc, ch):
        kept = F.transform(acc, lambda x: F.struct(F.concat(x["s"], ch).alias("s"), x["d"].alias("d")))
        dropped = F.transform(
            F.filter(acc, lambda x: x["d"] < max_deletions),
            lambda x: F.struct(x["s"].alias("s"), (x["d"] + 1).alias("d")),
        )
        return F.concat(kept, dropped)

    states = F.aggregate(col_of(chars), start, step)
    return F.filter(F.transform(states, lambda x: x["s"]), lambda s: s != "")


def jaccard_deletions(threshold: float, size: Column) -> Column:
    """Deletions a set of ``size`` members may need to meet a set at Jaccard ``threshold``."""
    # |A| - |A ∩ B| <= (1 - t) / t * |A ∩ B| and |A ∩ B| <= |A| give |A| - |A ∩ B| <= (1 - t) * |A|.
    return F.floor(size * F.lit(1.0 - threshold) + F.lit(1e-9)).cast("int")


def best_similar(
    candidates: DataFrame,
    targets: DataFrame,
    *,
    key: str,
    block: list[str],
    target_id: str,
    threshold: float = 60.0,
    exact_score: float = 100.0,
    contain_score: float = 90.0,
    jaccard_weight: float = 80.0,
    exact_pick: str = "min",
    include_exact: bool = True,
) -> DataFrame:
    """Best target for each distinct (block, key) of ``candidates``.

    Score: equal keys ``exact_score``; either key containing the other
    ``contain_score``; else ``jaccard_weight`` times the Jaccard index of the
    two character sets. The best score at or above ``threshold`` wins, ties to
    the lowest ``target_id`` (for equal keys, ``exact_pick`` may pick the
    highest instead). Returns (block..., key, target_id, score, tier) with tier
    ``exact`` or ``fuzzy``; unmatched candidates are absent.
    """
    cands = candidates.select(*block, key).distinct()
    tgt = targets.select(*block, F.col(key).alias("_tkey"), F.col(target_id).alias("_tid"))
    by_key = tgt.groupBy(*block, "_tkey").agg(
        F.min("_tid").alias("_tid"), F.max("_tid").alias("_tid_max")
    )

    tiers = []
    if include_exact and exact_score >= threshold:
        pick = "_tid" if exact_pick == "min" else "_tid_max"
        exact = cands.join(
            by_key.select(*block, F.col("_tkey").alias(key), F.col(pick).alias("_tid")),
            [*block, key],
        ).select(*block, key, F.lit(float(exact_score)).alias("_score"), "_tid")
        tiers.append(exact)

    if contain_score >= threshold:
        # All containments score alike, so the lowest target of each text is enough: targets are
        # grouped by their substrings instead of being paired with every candidate they contain.
        # Substrings are generated once per distinct target key and kept only where they equal a
        # candidate key.
        t_subs = (
            by_key.select("_tkey").distinct()
            .select("_tkey", F.explode(substrings("_tkey")).alias(key))
            .where(F.col("_tkey") != F.col(key))
            .join(cands.select(key).distinct(), key, "left_semi")
        )
        in_target = cands.join(
            t_subs.join(by_key.select(*block, "_tkey", "_tid"), "_tkey").groupBy(*block, key).agg(F.min("_tid").alias("_tid")),
            [*block, key],
        )
        # Candidate contains target: the target is one of the candidate's substrings.
        c_subs = cands.select(*block, key, F.explode(substrings(key)).alias("_tkey"))
        in_cand = c_subs.join(by_key.select(*block, "_tkey", "_tid"), [*block, "_tkey"]).where(
            F.col("_tkey") != F.col(key)
        )
        contain = in_target.select(*block, key, "_tid").unionByName(in_cand.select(*block, key, "_tid"))
        tiers.append(contain.select(*block, key, F.lit(float(contain_score)).alias("_score"), "_tid"))

    if jaccard_weight >= threshold:
        t_ratio = threshold / jaccard_weight
        # Sets up to this size meet through deletion variants (at most a few thousand each);
        # pairs involving a larger set meet through prefix filtering, which any two sets at
        # the threshold satisfy, and a set can pair with a larger one only if it is at
        # least the threshold share of its size.
        max_variant_set = VARIANT_SET_LIMIT
        min_prefix_set = math.ceil(t_ratio * (max_variant_set + 1) - 1e-9)
        t_sets = by_key.select(*block, char_set("_tkey").alias("_cs"), "_tid").groupBy(*block, "_cs").agg(
            F.min("_tid").alias("_tid")
        )
        c_sets = cands.select(*block, key, char_set(key).alias("_ccs"))

        def score(common: Column, size: Column, other: Column) -> Column:
            return common / (size + other - common) * F.lit(float(jaccard_weight))

        def variants(df: DataFrame, cs: str) -> DataFrame:
            sets = df.select(cs).distinct().where((F.size(cs) > 0) & (F.size(cs) <= max_variant_set))
            return sets.select(
                cs, F.explode(deletion_variants(cs, jaccard_deletions(t_ratio, F.size(cs)))).alias("_v")
            )

        def prefixes(df: DataFrame, cs: str, least: int, most: int | None = None) -> DataFrame:
            # Prefixes in character order.
            sets = df.select(cs).distinct().where(F.size(cs) >= least)
            sets = sets if most is None else sets.where(F.size(cs) <= most)
            length = F.size(cs) - F.ceil(F.size(cs) * F.lit(t_ratio)).cast("int") + 1
            return sets.select(cs, F.explode(F.slice(cs, 1, length)).alias("_tok"))

        # Among the targets that hold all characters of a variant, the smallest set scores best, so
        # only that one meets the candidates: no pair of similar sets is ever formed. The variant
        # that is the whole intersection gives the true score, any other a lower one.
        c_variants = variants(c_sets, "_ccs")
        smallest = (
            variants(t_sets, "_cs").join(c_variants.select("_v").distinct(), "_v", "left_semi")
            .join(t_sets, "_cs").groupBy(*block, "_v")
            .agg(F.min(F.struct(F.size("_cs").alias("size"), F.col("_tid").alias("tid"))).alias("_t"))
        )
        best_of_set = (
            c_sets.select(*block, "_ccs").distinct().join(c_variants, "_ccs").join(smallest, [*block, "_v"])
            .select(*block, "_ccs", score(F.length("_v"), F.size("_ccs"), F.col("_t.size")).alias("_score"), F.col("_t.tid").alias("_tid"))
            .where(F.col("_score") >= threshold)
            .groupBy(*block, "_ccs").agg(F.min(F.struct((-F.col("_score")).alias("neg"), F.col("_tid").alias("tid"))).alias("_b"))
        )
        tiers.append(c_sets.join(best_of_set, [*block, "_ccs"]).select(
            *block, key, (-F.col("_b.neg")).alias("_score"), F.col("_b.tid").alias("_tid")))

        large = max_variant_set + 1
        large_pairs = (
            prefixes(c_sets, "_ccs", large).join(prefixes(t_sets, "_cs", min_prefix_set), "_tok").select("_ccs", "_cs")
            .unionByName(prefixes(c_sets, "_ccs", min_prefix_set, max_variant_set)
                         .join(prefixes(t_sets, "_cs", large), "_tok").select("_ccs", "_cs"))
            .distinct()
            .withColumn("_score", score(F.size(F.array_intersect("_ccs", "_cs")), F.size("_ccs"), F.size("_cs")))
            .where(F.col("_score") >= threshold)
        )
        tiers.append(c_sets.join(large_pairs, "_ccs").join(t_sets, [*block, "_cs"]).select(*block, key, "_score", "_tid"))

    scored = tiers[0]
    for t in tiers[1:]:
        scored = scored.unionByName(t)
    best = scored.groupBy(*block, key).agg(
        F.min(F.struct((-F.col("_score")).alias("neg"), F.col("_tid").alias("tid"))).alias("_b")
    )
    return best.select(
        *block,
        key,
        F.col("_b.tid").alias(target_id),
        (-F.col("_b.neg")).alias("score"),
        F.when(-F.col("_b.neg") >= exact_score, "exact").otherwise("fuzzy").alias("tier"),
    )


def first_rule_match(
    names: DataFrame,
    rules: DataFrame,
    *,
    name: str,
    rule_name: str = "rule_event",
    order: str = "rule_order",
    table: str = "rule_table",
) -> DataFrame:
    """For each distinct ``name`` and each rule table, the rule to apply.

    An exact, case-sensitive name match wins; otherwise the first rule in
    ``order`` whose lower-cased name contains the lower-cased ``name`` or is
    contained in it. Returns the distinct names joined to the chosen rule rows
    (rule columns prefixed as in ``rules``); names with no rule are absent.
    """
    n = names.select(name).distinct().where(F.col(name).isNotNull())
    r = rules.withColumn("_lrule", F.lower(rule_name))

    exact = n.join(r, n[name] == r[rule_name]).select(name, table, order, F.lit(0).alias("_tier"))
    n_low = n.withColumn("_lname", F.lower(name))
    # The rule name is a substring of the name.
    name_subs = n_low.select(name, F.explode(substrings("_lname")).alias("_sub"))
    rule_in_name = name_subs.join(r, name_subs["_sub"] == r["_lrule"]).select(name, table, order)
    # The name is a substring of the rule name.
    rule_subs = r.select(table, order, F.explode(substrings("_lrule")).alias("_sub"))
    name_in_rule = n_low.join(rule_subs, n_low["_lname"] == rule_subs["_sub"]).select(name, table, order)
    partial = rule_in_name.unionByName(name_in_rule).select(name, table, order, F.lit(1).alias("_tier"))

    chosen = (
        exact.unionByName(partial)
        .groupBy(name, table)
        .agg(F.min(F.struct("_tier", order)).alias("_c"))
        .select(name, table, F.col(f"_c.{order}").alias(order))
    )
    return chosen.join(rules.drop(rule_name), [table, order])


def max_deletions_for(size: int, threshold: float) -> int:
    """Python twin of ``jaccard_deletions``, for sizing and tests."""
    return math.floor(size * (1.0 - threshold) + 1e-9)
