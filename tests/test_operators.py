"""Generic operators checked against brute-force Python on small built rows."""
import random

from pyspark.sql import functions as F

from altimark.functions.rules import bounds_frame, PLAUSIBILITY_BOUNDS
from altimark.operators.dedup import keep_first, nulls_last
from altimark.operators.keys import assign_keys
from altimark.operators.matching import best_similar, first_rule_match


def test_keep_first_with_hot_key(spark):
    # One key holds most rows; the survivor is the smallest ordering tuple, NULLs last.
    rows = [("hot", i, None if i % 7 == 0 else f"v{i % 5}") for i in range(3000)]
    rows += [("cold", 5, None), ("cold", 5, "b"), ("cold", 9, "a")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r["k"]: (r["o"], r["v"]) for r in keep_first(df, ["k"], ["o", *nulls_last("v")]).collect()}
    assert got == {"hot": (0, None), "cold": (5, "b")}


def test_keep_first_keeps_an_earlier_distinct(spark):
    # A key computed after a distinct must stay computed on the distinct rows only.
    df = spark.createDataFrame([(f"n{i % 10}", i % 3) for i in range(200)], "name string, g int")
    cands = df.distinct().withColumn("key", F.upper("name"))
    out = keep_first(cands, ["key"], ["g"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2, plan
    assert sorted((r["key"], r["g"]) for r in out.collect()) == [(f"N{i}", 0) for i in range(10)]


def test_assign_keys_dense_and_ordered_first(spark):
    df = spark.createDataFrame([(f"n{i}", i % 3 == 0) for i in range(500)], "name string, first boolean")
    keyed = assign_keys(df, "k", ["name"], leading=F.when(F.col("first"), 0).otherwise(1), buckets=7).collect()
    keys = sorted(r["k"] for r in keyed)
    assert keys == list(range(1, 501))
    n_first = sum(1 for r in keyed if r["first"])
    assert all(r["k"] <= n_first for r in keyed if r["first"])
    again = {r["name"]: r["k"] for r in assign_keys(df.repartition(3), "k", ["name"],
                                                   leading=F.when(F.col("first"), 0).otherwise(1),
                                                   buckets=7).collect()}
    assert again == {r["name"]: r["k"] for r in keyed}


def brute_best(cands, targets, threshold=60.0):
    out = {}
    for block, key in cands:
        best = None
        for tblock, tkey, tid in targets:
            if tblock != block:
                continue
            if key == tkey:
                s = 100.0
            elif key in tkey or tkey in key:
                s = 90.0
            else:
                a, b = set(key), set(tkey)
                s = len(a & b) / len(a | b) * 80 if a and b else 0.0
            if s >= threshold and (best is None or (-s, tid) < (-best[0], best[1])):
                best = (s, tid)
        if best is not None:
            out[(block, key)] = best
    return out


def test_best_similar_equals_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "ABCDEIORMNST"

    def word():
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9)))

    targets = [(rnd.choice(["Jan", "Feb"]), word(), i + 1) for i in range(250)]
    targets += [("Jan", "ROME", 900), ("Jan", "NEWYORKCITY", 901), ("Feb", "CBAD", 902), ("Jan", "", 903)]
    cands = {(rnd.choice(["Jan", "Feb"]), word()) for _ in range(120)}
    cands |= {("Jan", "MORE"), ("Jan", "NEWYORK"), ("Feb", "ABC"), ("Jan", "ROMA"), ("Jan", "")}
    # Long keys with many distinct characters take the prefix-filter path.
    wide = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123"
    for i in range(40):
        k = "".join(rnd.sample(wide, rnd.randint(14, 28)))
        targets.append((rnd.choice(["Jan", "Feb"]), k, 2000 + i))
        cands.add((rnd.choice(["Jan", "Feb"]), "".join(sorted(set(k) - set(rnd.sample(k, 2)))) + "9"))
    cdf = spark.createDataFrame(sorted(cands), "m string, k string")
    tdf = spark.createDataFrame(targets, "m string, k string, id long")
    got = {(r["m"], r["k"]): (r["score"], r["id"]) for r in
           best_similar(cdf, tdf, key="k", block=["m"], target_id="id").collect()}
    assert got == brute_best(sorted(cands), targets)
    assert got[("Jan", "NEWYORK")][0] == 90.0
    assert got[("Feb", "ABC")][0] == 90.0 or got[("Feb", "ABC")][0] >= 60.0


def brute_rule(name, entries):
    for order, (event, *_rest) in enumerate(entries):
        if event == name:
            return order
    for order, (event, *_rest) in enumerate(entries):
        if event.lower() in name.lower() or name.lower() in event.lower():
            return order
    return None


def test_first_rule_match_equals_brute_force(spark):
    names = ["100 Metres", "2000 Metres Steeplechase", "60 Metres", "Shot Put", "shot put", "Mile", "",
             "Half Marathon", "Marathon", "10 Kilometres Race Walk", "Metres", "x"]
    df = spark.createDataFrame([(n,) for n in names], "event string")
    got = {(r["event"], r["rule_table"]): r["rule_order"]
           for r in first_rule_match(df, bounds_frame(spark), name="event").collect()}
    for table, entries in PLAUSIBILITY_BOUNDS.items():
        for n in names:
            assert got.get((n, table)) == brute_rule(n, entries), (n, table)
