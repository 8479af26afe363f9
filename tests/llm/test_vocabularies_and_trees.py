"""Token counts under a vocabulary table and licences of source trees, against plain versions."""
import random
import re
from functools import lru_cache

from altimark.llm.source_trees import scan_source_trees
from altimark.llm.unigram import count_tokens

PIECES = "piece string, score double"


def plain_counts(text, pieces):
    """Parts and unknown letters by trying every way to cut each word."""
    lowest = min(pieces.values()) - 10

    @lru_cache(None)
    def best(word):
        if not word:
            return (0.0, 0, 0)
        tries = []
        for end in range(1, len(word) + 1):
            part, (score, parts, unknown) = word[:end], best(word[end:])
            if part in pieces:
                tries.append((score + pieces[part], parts - 1, unknown))
            elif end == 1:
                tries.append((score + lowest, parts - 1, unknown - 1))
        return max(tries)

    found = [best("▁" + word) for word in (text or "").split()]
    return -sum(f[1] for f in found), -sum(f[2] for f in found)


def test_token_counts_equal_the_best_of_all_segmentations(spark):
    rng = random.Random(2)
    pieces = {"".join(rng.choices("▁abcd", k=rng.randint(1, 4))): -rng.randint(1, 12) / 4 for _ in range(60)}
    pieces.pop("d", None)
    rows = list(pieces.items()) + [("a", -50.0), ("a", None), (None, -1.0), ("", 5.0)]
    pieces["a"] = max(pieces.get("a", -50.0), -50.0)
    texts = ["".join(rng.choices("abcde 　\n", k=rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " \t ", "a" * 300, "é𝒳 ▁ a", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    got = {r.doc_id: (r.tokens, r.unknown) for r in count_tokens(docs, spark.createDataFrame(rows, PIECES)).collect()}
    assert got == {i: plain_counts(t, pieces) for i, t in enumerate(texts)}


def test_token_counts_of_long_words_and_empty_tables(spark):
    vocabulary = spark.createDataFrame([("▁", -1.0), ("ab", -1.0)], PIECES)
    docs = spark.createDataFrame([(1, "ab" * 500_000)], "doc_id long, text string")
    assert count_tokens(docs, vocabulary).first()[1:] == (500_001, 0)
    assert count_tokens(docs.where("false"), vocabulary).count() == 0
    short = spark.createDataFrame([(1, "ab c")], "doc_id long, text string")
    assert count_tokens(short, vocabulary.where("false")).first()[1:] == (5, 5)


def carried(content, licences):
    """Names of the licences in a text, comparing every run of its words with every licence."""
    if content is None:
        return []
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    have, places, names = words(content), [], set()
    for name, text in licences:
        want = words(text)
        if name is None or not want:
            continue
        places += [(i, i + len(want), name) for i in range(len(have)) if have[i : i + len(want)] == want]
        for line in content.split("\n"):
            before, tag, after = line.lower().partition("spdx-license-identifier:")
            if tag and name.lower() in re.split(r"[\s()]+", after):
                names.add(name)
    names |= {n for i, j, n in places if not any(a <= i and j <= b and b - a > j - i for a, b, _ in places)}
    return sorted(names)


def test_licences_equal_a_comparison_of_all_words(spark):
    rng = random.Random(9)
    licences = [("Short", "use it"), ("Long", "Use it, and share it"), ("Twin", "use IT!"), ("Other-1.0", "share it freely now"),
                ("Wordless", "..."), (None, "and"), ("Textless", None)]
    parts = ["use", "it", "IT,", "and\n", "share", "freely", "now", "user", "\nSPDX-License-Identifier: (other-1.0 OR Short)\n",
             "// spdx-license-identifier: wordless\n", "Long"]
    folders = ["", "a/", "a/b/", "a/b/c/", "ab/", "d/"]
    files = []
    for i in range(400):
        name = rng.choice(["LICENSE", "licence.md", "Copying-x", "licenses", "m.py", "n.py", "o.py"])
        content = " ".join(rng.choices(parts, k=rng.randint(0, 9))) if rng.random() < 0.5 else rng.choice(["", None, "x"])
        files.append((i, rng.choice([*"pqrstuvw", None]), rng.choice(folders) + name if i % 40 else None, content))
    own = {f[0]: carried(f[3], licences) for f in files}
    given = {}
    for i, repo, path, _ in files:
        if repo and path and own[i] and re.split("[.-]", path.split("/")[-1])[0].lower() in ("license", "licence", "copying"):
            given.setdefault((repo, path.rpartition("/")[0]), set()).update(own[i])
    want = {}
    for i, repo, path, _ in files:
        want[i] = (own[i], "file") if own[i] else ([], "none")
        folder = path.rpartition("/")[0] if repo and path and not own[i] else None
        while folder is not None:
            if (repo, folder) in given:
                want[i] = (sorted(given[repo, folder]), "folder")
                break
            folder = folder.rpartition("/")[0] if folder else None
    tables = (spark.createDataFrame([(*f, 1) for f in files], "file_id long, repo string, path string, content string, own int"),
              spark.createDataFrame(licences, "name string, text string"))
    got = scan_source_trees(*tables).collect()
    assert {r.file_id: (r.licences, r.origin) for r in got} == want and len(got) == len(files)
    assert {o for _, o in want.values()} == {"file", "folder", "none"}
    assert scan_source_trees(tables[0].where("false"), tables[1]).count() == 0
    assert {r.origin for r in scan_source_trees(tables[0], tables[1].where("false")).collect()} == {"none"}
