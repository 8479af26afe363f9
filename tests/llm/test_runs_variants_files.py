"""Periodic runs, spelling variants and token files against plain versions, on small rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from altimark.llm import periodic, token_files, variants

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def plain_runs(words):
    """Every stretch with a period, tried one by one; the smallest period of each counts."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(24, 3 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((start, p, length) for (start, length), p in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a " * 23, "a " * 24, " x " * 700, "a b " * 12 + "b " * 40]
    for _ in range(150):
        # Made-up words in passages that repeat, some with a changed word inside.
        words = []
        for _ in range(rng.randint(1, 4)):
            part = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 31, 70]))]
            words += part * rng.randint(1, 6) + part[: rng.randint(0, len(part))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "z"
        texts.append("\t".join(words))
    texts.append(" ".join(f"w{i % 1500}" for i in range(20_000)))
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, row string").repartition(4)
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.text
        dropped = {i for start, p, length in runs for i in range(start + p, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.row == "kept"
    assert sum(len(r.runs) for r in got) > 100


def test_no_documents_have_no_runs(spark):
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words", [2, 50])
def test_near_words_equal_brute_force(spark, group_words):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))) for _ in range(250)} | {"a" * 7, "a" * 8, "x" * 300})
    table = spark.createDataFrame([(w, i + 2) for i, w in enumerate(words)], "word string, n long")
    got = sorted(tuple(r) for r in variants.near_words(table, group_words).collect())
    assert got == sorted((a, b, j + 2) for a in words for j, b in enumerate(words) if a != b and abs(len(a) - len(b)) < 2 and one_edit(a, b))


def test_variants_follow_forms_to_their_root(spark):
    # Made-up spellings: each is ten times as frequent as the next.
    texts = ["Harbours " * 300, "harbour, " * 30 + "HARBOUR", "harboor " * 3, "lantern " * 2 + "once Éclairs éclairs", None, ""]
    docs = spark.createDataFrame([(t, None) for t in texts], "text string, form string")
    got = {r.word: r for r in variants.spelling_variants(docs).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in got.items()} == {
        "harbours": (300, 1, None, None, "harbours"),
        "harbour": (31, 2, None, None, "harbour"),
        "harboor": (3, 1, "harbour", 31, "harbour"),
        "lantern": (2, 0, None, None, "lantern"),
    }
    chain = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(19)], "word string, form string")
    assert {r.root for r in variants.roots(chain).collect()} == {"w19"}
    assert variants.spelling_variants(docs.limit(0)).collect() == []


def test_token_files_hold_the_librarys_ids(spark):
    rng = random.Random(5)
    texts = [None, "", "<|endoftext|>", "a<|endoftext|> b", "Ünï §ø  \n\n x", " 　 '́", " " * 400_000, "ab" * 50_000]
    texts += ["".join(rng.choice("ab c,\n'9é漢") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    rows = [(i * 7 % 1000 if i else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id int, text string, part int").repartition(5)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(docs, path, VOCABULARY)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.orc(f"{path}/parts").count() > 3
    read = token_files.read_token_files(spark, path)
    got = read.withColumn("crc", token_files.ids_crc32("token_ids")).collect()
    library = Tokenizer.from_file(VOCABULARY)
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in [*rows, rows[5]]]
    assert Counter((r.doc_id, *r.token_ids) for r in got) == Counter((i, *ids) for i, ids in want)
    start = 0
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        assert r.crc == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        start += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.doc_id for r in read.where("doc_id = 14").collect()] == [14]
    token_files.write_token_files(docs.limit(0), f"{path}-empty", VOCABULARY)
    assert token_files.read_token_files(spark, f"{path}-empty").collect() == []
