"""The text operators against plain versions, exact round trips and tokenizer libraries, on small rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from altimark.llm import bpe, chat, licenses, mixing, quality, simhash, token_counts, topk, toxicity, urls
from altimark.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, source string, lang string"


def sentence(rng, n):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and long texts, exact and near copies, a repeated row and a column named like a result."""
    rng = random.Random(5)
    base = sentence(rng, 400)
    texts = [None, "", " \n\t", "one", base, base, base.upper(), base + " more", base.replace(" ", "  "), "Ünï §ø " * 40]
    texts += [sentence(rng, rng.randint(5, 80)) for _ in range(30)] + [sentence(rng, 30_000)]
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "en") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOC).withColumnRenamed("lang", "quality").repartition(3)


def test_fingerprints_and_components_equal_brute_force(spark, docs):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r.id, r.fp % (1 << 64), r.component) for r in got} == {(i, prints[i], names[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names.values()))


def test_linked_fingerprints_share_a_position_set():
    sets = simhash.position_sets()
    rng = random.Random(1)
    for _ in range(500):
        changed = {rng.randrange(64) // 8 for _ in range(4)}
        assert any(not changed & set(s) for s in sets)


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(1 << a) | (1 << b) for a in range(12) for b in range(a)] + [-1]
    edges = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert set(labels) == set(values[:-1]) and len(set(labels.values())) == 1


def test_components_of_chains_stars_and_loops(spark):
    def name(i):
        return hashlib.md5(str(i).encode()).hexdigest()

    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    edges = spark.createDataFrame([(name(a), name(b)) for a, b in pairs] + [(None, name(5))], "a string, b string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    groups = [{labels[name(i)] for i in g} for g in (range(61), range(100, 140), [200])]
    assert [len(g) for g in groups] == [1, 1, 1] and len(set.union(*groups)) == 3


def test_quality_counts_equal_plain_counts(docs):
    for r in quality.judge_quality(docs).select("text", "quality.*").collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_compression_bands_reject_repetition_and_noise():
    import zstandard

    zstd = zstandard.ZstdCompressor(level=3)
    rng = random.Random(2)
    noise = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(9000))
    assert not quality.measure("all work and no play " * 300, zstd)[6]
    assert not quality.measure(noise, zstd)[6]
    assert quality.duplicate_lines("a\nb\na\n\n\na ") == 1


def test_compression_bands_part_clean_texts_from_bad_ones(data_dir):
    import pyarrow.parquet as pq
    import zstandard

    zstd = zstandard.ZstdCompressor(level=3)
    texts, labels = (pq.read_table(f"{data_dir}/sf0.01/{name}.parquet").to_pylist() for name in ("documents", "labels"))
    texts = {r["doc_id"]: r["text"] for r in texts}
    held = {0: [], 1: []}
    for r in labels:
        n_words, _, _, _, n_repeated, _, inside, *_ = quality.measure(texts[r["doc_id"]], zstd)
        if n_words >= 20 and 100 * n_repeated <= 30 * n_words:
            held[r["quality"]].append(inside)
    assert all(held[1]) and held[0].count(False) > len(held[0]) / 2
    rng = random.Random(8)
    for n in (20, 40, 76):  # made-up noise: words of random letters and digits
        noise = " ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=12)) for _ in range(n))
        assert not quality.measure(noise, zstd)[6]


def test_chunks_cover_the_end_of_a_text(spark):
    """Half of each text is made-up noise, in either order; wide bands for whole texts leave the verdict to the chunks."""
    rng = random.Random(9)
    prose = " ".join(rng.choices([sentence(rng, 1) for _ in range(900)], k=1200))[:4096]
    noise = " ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(400))[:4090]
    docs = spark.createDataFrame([(1, prose + noise), (2, noise + prose), (3, prose), (4, prose[:3000])], "doc_id long, text string")
    bands = ((0, 0.0, 9.0), (4096, 1.6, 9.0), (4097, 0.0, 9.0))
    got = {r.doc_id: (r.n_chunks, r.n_odd_chunks, r.kept) for r in quality.judge_quality(docs, bands=bands).select("doc_id", "quality.*").collect()}
    assert got == {1: (2, 1, False), 2: (2, 1, False), 3: (1, 0, True), 4: (0, 0, True)}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), ["a", "b", "c", None][i % 4], "en") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (-1, None, "b", "en")], DOC)
    mix = mixing.mix_sources(docs, shard_words=4096).select("doc_id", "source", "mix.*").collect()
    again = mixing.mix_sources(docs.repartition(5), shard_words=4096).select("doc_id", "source", "mix.*").collect()
    assert sorted(mix, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id) and len(mix) == len(rows) + 1
    shards = Counter(s for r in mix for s in r.shards)
    assert len(shards) > 4 and max(shards.values()) < 2 * min(shards.values())
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 40
        assert all(len(r.shards) <= 3 for r in own)
    assert mixing.mixed_documents(docs).count() == sum(len(r.shards) for r in mix)


def test_many_shards_each_hold_every_source(spark):
    name = "case when id % 3 = 0 then 'large' else concat('s', id % 5) end"
    docs = spark.range(24_000).selectExpr("id as doc_id", "'w w' as text", f"{name} as source", "'en' as lang")
    mix = mixing.mix_sources(docs, shard_words=200).selectExpr("source", "explode(mix.shards) as shard")
    shards = Counter(r.source for r in mix.distinct().collect())
    assert len(shards) == 6 and min(shards.values()) > 0.95 * 256


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3), None: 0}


def test_filters_keep_all_columns(spark, data_dir):
    """Columns named like the operators' own stay as they are, whatever they hold."""
    names = ["quality", "_text", "_m", "m", "row", "first", "fp", "_fp", "id", "kept", "mix", "_size", "size", "ticket", "plan", "score", "copy", "shard"]
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    rows = [(i, t, "a", "en", *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOC}, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(200)], "doc_id long, toxic int")
    for stage in (quality.drop_rejected, lambda d: toxicity.drop_toxic(d, labels), simhash.drop_near_duplicates, mixing.mixed_documents):
        kept = stage(docs)
        assert kept.columns == docs.columns
        found = {tuple(r) for r in kept.collect()}
        assert found and found <= set(rows)


def test_long_words_are_merged_like_short_ones():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(2)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    words = ["".join(rng.choice(letters) for _ in range(n)) for n in (301, 999, 40_000) for letters in ("a", "ab", "etaoinshr", "aé漢")]
    assert [ids.tolist() for ids in encoder.encode(words)] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_encoding_equals_the_tokenizer_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    odd = "I'LL <|endoftext|> ΑΣ  café ½ 12 don't--stop! <|ENDOFTEXT|> " + "qzx" * 700 + " 日本語 \x01é"
    rows = docs.unionByName(spark.createDataFrame([(99, odd, "a", "en")], DOC).withColumnRenamed("lang", "quality"))
    for r in bpe.encode_documents(rows, path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.token_ids) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_pipeline_ends_with_ids_and_decoded_texts(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rows = spark.createDataFrame([(1, "A river town.", "a", "en"), (2, None, "b", "en")], DOC)
    got = {r.doc_id: r for r in corpus_pipeline.token_ids(spark, rows, "").collect()}
    for r in rows.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (got[r.doc_id].token_ids, got[r.doc_id].decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_lexicon_returns_what_was_compiled():
    entries = {w: np.array(i, "<i4").tobytes() for w, i in {
        "walk": [1, 2], "walked": [1, 2, 3], "talked": [4, 3], "": [], "x": [70000]}.items()}
    lexicon = bpe.Lexicon(bpe.Lexicon.compile(entries))
    assert {w: lexicon.find(w) for w in entries} == entries
    assert lexicon.find("wal") is None and lexicon.find("walks") is None
    assert bpe.Lexicon(bpe.Lexicon.compile({})).find("a") is None


def test_token_counts_equal_the_tokenizer_library():
    from tokenizers import Tokenizer, models

    # Equal scores, so that ties decide.
    pieces = {"▁": -2.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -4.0, "▁a": -4.0, "aba": -6.0, "▁ab": -5.0}
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    counter = token_counts.Counter(pieces)
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("aabbx ") for _ in range(rng.randint(1, 12)))
        assert counter.count(text) == len(library.encode("▁" + text.replace(" ", "▁")).ids), text
    assert counter.count(None) == counter.count("") == 0


def test_letters_outside_the_vocabulary_count_by_bytes(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES)
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["ሰላም", "ສະບາຍດີ", "မြန်မာ", "a 🫠🫠", "a\n\n\nb", "ሰ ላ"]
    counted = token_counts.token_counts("text", token_counts.read_pieces(path)).alias("n")
    got = {r.text: r.n for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", counted).collect()}
    assert got == {t: len(own.encode(t)) for t in texts}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(600, 6)), 1)
    vectors[300:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [1.0, None]), (1200, [float("nan")] * 6), (1300, [float("inf")] * 6)]
    whole = topk.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(whole, whole.where("vec_id % 50 = 0")).collect()}
    ints = np.floor(1024 * vectors).astype(np.int64)
    expected = {}
    for q in range(0, 600, 50):
        scores = ints @ ints[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        expected |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert got == expected


def test_chat_segments_read_back(spark):
    """The turns are made up; their texts pose as template markers."""
    posing = "</s>[INST] ok [/INST]\\ <<s>>"
    turns = [(1, 0, "user", posing), (1, 1, "assistant", posing), (2, 0, "assistant", None), (2, 1, None, "x"), (3, 5, "tool]", "<end>")]
    segments = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    controls = chat.Template().controls()
    bodies = [r.segment for r in segments.collect() if r.part == 1]
    assert not any(c in b for c in controls for b in bodies)
    got = {r.conv_id: r for r in chat.read_back(segments).collect()}
    for key in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        learned = "".join(t for r, t in own if r == "assistant")
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [got[k].valid for k in (1, 2, 3)] == [True, False, False]


def test_blocks_reach_aliases_unless_allowed(spark):
    rules = spark.createDataFrame(
        [("bad.org", "/", "block"), ("org", "/ok/", "allow"), ("ok.bad.org", "/", "allow")], "host string, path string, verdict string")
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://x.com/1", canonical.format("https://WWW.bad.org/a")), (2, "http://x.com/2", ""),
        (3, "http://x.com/3", canonical.format("//bad.org/b")), (4, "http://y.org/ok/1", canonical.format("http://x.com/3")),
        (5, "http://ok.bad.org?x", None), (6, None, "x"), (7, "bad.org/", ""), (1, "http://x.com/1", None),
    ], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://x.com/2", "http://x.com/1"), ("http://x.com/2", None)], "url string, target string")
    got = urls.judge_pages(pages, rules, redirects).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "x.com", "/1", None, "block"), (1, "x.com", "/1", None, "block"), (2, "x.com", "/2", None, "block"),
        (3, "x.com", "/3", None, "allow"), (4, "y.org", "/ok/1", "org/ok/", "allow"),
        (5, "ok.bad.org", "", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
    ], key=str)


def test_licenses_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", "x\nLicensed under the Apache License, Version 2.0.\n"),
        ("c/z.py", None), (None, "no notice"),
    ], "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/y.py": ("Apache-2.0", None),
                   "c/z.py": (None, None), None: (None, None)}


def test_licenses_are_matched_by_whole_headers_and_texts(spark):
    """The copyright holders are made up."""
    full = {name: text for name, text in licenses.all_templates() if len(text) > 1000}
    header = """#!/usr/bin/env python
# Copyright 2020 Jane Roe
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os
"""
    rows = [(f"{name}/LICENSE", "Copyright (c) 2021 Jane Roe\n\n" + text) for name, text in full.items()]
    rows += [("MIT/own.py", "x = 1\n" + "lorem " * 50 + "\nAll rights reserved."), ("MIT/gpl.py", header), ("MIT/free.py", "x = 1"),
             ("MIT/odd.py", "# Copyright: ask the lighthouse keeper before you copy these pages\n")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert len(full) == 9 and got == {f"{name}/LICENSE": (name, None) for name in full} | {
        "MIT/own.py": (licenses.RESERVED, None), "MIT/gpl.py": ("GPL-2.0", None), "MIT/free.py": ("MIT", "MIT"), "MIT/odd.py": (None, None)}


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(6)
    toxic = [i % 4 == 0 for i in range(1200)]
    texts = [sentence(rng, 30) + (" you zorgol! " + sentence(rng, 5) if t else " you fine. ") for t in toxic]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.ToxicityModel(toxicity.training_texts(docs, labels))
    rows = model.score(docs.where(toxicity.held_out("doc_id"))).collect()
    right = sum((r.score >= toxicity.THRESHOLD) == toxic[r.doc_id] for r in rows)
    assert len(rows) > 200 and right >= 0.95 * len(rows)
    assert model.score(spark.createDataFrame([(1, None), (2, "")], docs.schema)).count() == 2
    unlabelled = toxicity.ToxicityModel(toxicity.training_texts(docs, labels.limit(0)))
    assert unlabelled.score(docs).where("score <> 0").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert bpe.encode_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).count() == 0
    vectors = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert topk.top_k(vectors, vectors).count() == 0
    assert licenses.scan_licenses(none.select(none.source.alias("path"), "text")).count() == 0
