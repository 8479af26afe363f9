"""BPE encoding and decoding with a transducer lexicon.

The corpus decides which words are frequent. Their token ids are compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the ids stand on the
arcs. Executors map the file into memory, so all Python workers of a machine share one
copy. Words outside the lexicon are merged pair by pair in the vocabulary's order, many
words at a time, which gives the ids that the lexicon would have held.

The vocabulary file is a byte-level BPE with word ends, in the JSON format of the
``tokenizers`` library: text is brought to NFC, white space runs become one space,
letters are lower-cased, and the ids equal those of that library (but for code points
that one of the two does not know yet as letters).
"""

from __future__ import annotations

import json
import mmap
import os
import struct
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from altimark.llm.tables import stored
from altimark.sources.store import scratch_path

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
CACHED_BYTES = 24 << 20
ENTRY_BYTES = 200  # of a cached word besides its letters and ids
LONG_PIECE = 300
COUNTED_WORDS = 150_000
TEXTS_AT_ONCE = 256
WORD_END = "</w>"
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_JOIN = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def words_of(text: str) -> list[str]:
    """Normalized text split at spaces and line ends, which no token crosses."""
    # Lower-casing goes letter by letter, so a final sigma is not treated apart.
    normalized = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return normalized.replace("\n", " ").split(" ")


class Vocabulary:
    """Ids, merge order and text rules read from one vocabulary file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        # Ids of each byte's letter, within and at the end of a word; -1 where there is none.
        self.inner = np.array([self.ids.get(letter, -1) for letter in byte_letters()])
        self.final = np.array([self.ids.get(letter + WORD_END, -1) for letter in byte_letters()])
        # Pairs of ids in order, and for each its rank and the id it becomes, as one number that sorts by rank.
        joins = {
            self.ids[a] << ID_BITS | self.ids[b]: rank << ID_BITS | self.ids[a + b]
            for rank, (a, b) in enumerate(model["merges"])
        }
        self.pair_joins = joins
        self.pairs = np.array([*sorted(joins), NO_JOIN])
        self.joins = np.array([joins.get(pair, NO_JOIN) for pair in self.pairs.tolist()])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        strings = {i: t for t, i in (self.ids | special).items()}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(splitter["pattern"]["Regex"])

    def pieces(self, word: str) -> list[str]:
        """A word's letters, digits and punctuation, which no merge joins."""
        return [word] if word.isalpha() else self.piece.findall(word)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and new id of each pair of ids, ``NO_JOIN`` for pairs that never merge."""
        pairs = left << ID_BITS | right
        at = self.pairs.searchsorted(pairs)
        return np.where((self.pairs[at] == pairs) & (left >= 0), self.joins[at], NO_JOIN)

    def merge(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each piece, four bytes each.

        In every piece the earliest learned pair is merged first, from the left. Pieces of
        one length go together, as the rows of a table that loses a column with each merge. Long ones
        are merged by themselves.
        """
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        merged = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if len(raw) > LONG_PIECE:
                merged[piece] = self.merge_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((piece, raw))
        for length, group in by_length.items():
            letters = np.frombuffer(b"".join([raw for _, raw in group]), np.uint8).reshape(-1, length)
            parts = self.inner[letters]
            parts[:, -1] = self.final[letters[:, -1]]
            names = np.array([piece for piece, _ in group], object)
            found = self.join(parts[:, :-1], parts[:, 1:])
            while len(names):
                at = found.argmin(1) if found.shape[1] else np.zeros(len(names), int)
                best = found[np.arange(len(names)), at] if found.shape[1] else np.full(len(names), NO_JOIN)
                live = best < NO_JOIN
                done, size = parts[~live].astype("<i4"), 4 * parts.shape[1]
                ids = done.tobytes()
                merged |= {piece: ids[i * size : (i + 1) * size] for i, piece in enumerate(names[~live])}
                # Bytes that the vocabulary lacks leave no id.
                merged |= {names[~live][i]: done[i][done[i] >= 0].tobytes() for i in np.flatnonzero((done < 0).any(1))}
                names, parts, found, at, best = (x[live] for x in (names, parts, found, at, best))
                if not len(names):
                    break
                rows, column = np.arange(len(names)), at[:, None]
                parts[rows, at] = best & ID_MASK
                parts = parts[np.arange(parts.shape[1]) != column + 1].reshape(len(rows), -1)
                found = found[np.arange(found.shape[1]) != column].reshape(len(rows), parts.shape[1] - 1)
                for pair, has in ((at, at < found.shape[1]), (at - 1, at > 0)):
                    r, c = rows[has], pair[has]
                    found[r, c] = self.join(parts[r, c], parts[r, c + 1])
        return merged


    def merge_long(self, raw: bytes) -> bytes:
        """Token ids of one piece: candidate pairs wait in a heap, parts are linked to their neighbours."""
        letters = np.frombuffer(raw, np.uint8)
        parts = self.inner[letters]
        parts[-1] = self.final[letters[-1]]
        first = self.join(parts[:-1], parts[1:])
        waiting = [(join, at) for at, join in enumerate(first.tolist()) if join < NO_JOIN]
        heapify(waiting)
        ids, size = parts.tolist(), len(parts)
        # A merged part stands at the place of its first letter; places inside it are skipped.
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        joins = {at: join for join, at in waiting}
        while waiting:
            join, at = heappop(waiting)
            if joins.get(at) != join:
                continue
            gone = after[at]
            ids[at], ids[gone] = join & ID_MASK, None
            joins.pop(gone, None)
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left, right in ((at, after[at]), (before[at], at)):
                if left < 0 or right >= size:
                    joins.pop(left, None)
                    continue
                found = self.pair_joins.get(ids[left] << ID_BITS | ids[right]) if min(ids[left], ids[right]) >= 0 else None
                if found is None:
                    joins.pop(left, None)
                else:
                    joins[left] = found
                    heappush(waiting, (found, left))
        return np.array([i for i in ids if i is not None and i >= 0], "<i4").tobytes()


class Lexicon:
    """Minimal acyclic transducer from words (as UTF-8 bytes) to id sequences.

    Equal states of the words' trie are stored once, children first, so words share
    endings as well as beginnings. Ids move towards the root as far as all words below
    an arc agree on them, which makes more states equal. A state is the number of its
    arcs, the place of its final ids, the arcs' bytes, then each arc's target and the
    place of its ids. Places are offsets in the file; 0 means none.

    A table of one byte per checksum value closes the file. It is set for the words held,
    so that most other words are told apart without a walk through the states.
    """

    CHECKSUMS = 1 << 20

    STATE = struct.Struct("<BI")
    ARC = struct.Struct("<II")
    BYTES = [bytes([b]) for b in range(256)]

    @staticmethod
    def compile(entries: dict[str, bytes]) -> bytes:
        trie: dict = {}
        held = bytearray(Lexicon.CHECKSUMS)
        for word, ids in entries.items():
            node, raw = trie, word.encode("utf-8", "surrogatepass")
            held[zlib.crc32(raw) % Lexicon.CHECKSUMS] = 1
            for b in raw:
                node = node.setdefault(b, {})
            node[-1] = tuple(i for (i,) in struct.iter_unpack("<i", ids))
        out, places = bytearray(Lexicon.ARC.size), {}

        def put(thing: tuple, data: bytes) -> int:
            if thing not in places:
                places[thing] = len(out)
                out.extend(data)
            return places[thing]

        def put_ids(ids: tuple[int, ...]) -> int:
            return put(("ids", ids), struct.pack(f"<H{len(ids)}i", len(ids), *ids)) if ids else 0

        def put_state(node: dict) -> tuple[int, tuple[int, ...]]:
            """Place of the state for ``node`` and the ids that all its words begin with."""
            below = [(b, *put_state(node[b])) for b in sorted(node) if b >= 0]
            final = [node[-1]] if -1 in node else []
            common = os.path.commonprefix([ids for *_, ids in below] + final)
            n = len(common)
            # A final state without ids of its own points to an empty list, not to 0.
            end = (put_ids(final[0][n:]) or put(("ids", ()), bytes(2))) if final else 0
            arcs = tuple((b, at, put_ids(ids[n:])) for b, at, ids in below)
            data = Lexicon.STATE.pack(len(arcs), end) + bytes(b for b, *_ in arcs)
            return put((end, arcs), data + b"".join(Lexicon.ARC.pack(*to) for _, *to in arcs)), common

        root, common = put_state(trie)
        start = put_ids(common)
        out[: Lexicon.ARC.size] = Lexicon.ARC.pack(root, start)
        return bytes(out + held)

    def __init__(self, data):
        self.data = data
        self.start = self.ARC.unpack_from(data, 0)
        self.held = len(data) - self.CHECKSUMS

    def ids_at(self, place: int) -> bytes:
        n = int.from_bytes(self.data[place : place + 2], "little")
        return self.data[place + 2 : place + 2 + 4 * n]

    def find(self, word: str) -> bytes | None:
        """Ids of ``word``, or None if the lexicon does not hold it."""
        data, (at, ids) = self.data, self.start
        raw = word.encode("utf-8", "surrogatepass")
        if not data[self.held + zlib.crc32(raw) % self.CHECKSUMS]:
            return None
        passed = [ids]
        for b in raw:
            first = at + self.STATE.size
            n = data[at]
            i = data.find(self.BYTES[b], first, first + n)
            if i < 0:
                return None
            at, ids = self.ARC.unpack_from(data, first + n + self.ARC.size * (i - first))
            passed.append(ids)
        passed.append(self.STATE.unpack_from(data, at)[1])
        if not passed[-1]:
            return None
        return b"".join([self.ids_at(p) for p in passed if p])


class KnownWords(dict):
    """Token ids of words met so far; others are looked up in the lexicon, else merged.

    A full cache is set aside, but for very long words, and those still in use come back from there.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def learn(self, words: Iterable[str]) -> None:
        """Make all ``words`` known, merging together those that neither cache nor lexicon holds."""
        if self.held >= CACHED_BYTES // 2:
            self.earlier = {word: ids for word, ids in self.items() if len(word) <= LONG_PIECE}
            self.clear()
            self.held = 0
        rare, unseen = {}, set(filterfalse(self.__contains__, words))
        self.held += sum(map(len, unseen)) * 4 + len(unseen) * ENTRY_BYTES
        for word in unseen:
            ids = self.earlier.get(word)
            if ids is None and self.lexicon:
                ids = self.lexicon.find(word)
            if ids is None:
                rare[word] = self.vocabulary.pieces(word)
            else:
                self[word] = ids
        # A word in punctuation is often known without it.
        self.update(self.vocabulary.merge({p for pieces in rare.values() for p in pieces if p not in self}))
        for word, pieces in rare.items():
            if pieces != [word]:
                self[word] = b"".join([self[p] for p in pieces])


class Encoder:
    """Encodes and decodes whole texts."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.known = vocabulary, KnownWords(vocabulary, lexicon)

    def parts(self, text: str | None) -> list[str]:
        """A text cut before and after the special tokens' own strings."""
        cut = self.vocabulary.split_special
        return cut.split(text or "") if cut else [text or ""]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of whole texts; the special tokens' own strings become those tokens."""
        v, texts = self.vocabulary, iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            self.known.learn(chain.from_iterable(words_of(part) for t in some for part in self.parts(t)))
            for text in some:
                found = []
                for part in self.parts(text):
                    if part in v.special:
                        found.append(struct.pack("<i", v.special[part]))
                    else:
                        found += map(self.known.__getitem__, words_of(part))
                yield np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by spaces: the vocabulary file names no other decoder."""
        return " ".join(map(self.vocabulary.strings.__getitem__, ids))


ENCODERS: dict[str, Encoder] = {}  # of this worker process, the newest only


def worker_encoder(name: str, vocabulary) -> Encoder:
    """The encoder of a shipped lexicon; a reused worker keeps it for its next tasks."""
    if name not in ENCODERS:
        with open(SparkFiles.get(name), "rb") as file:
            lexicon = Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        ENCODERS.clear()
        ENCODERS[name] = Encoder(Vocabulary(vocabulary.value), lexicon)
    return ENCODERS[name]


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of some texts at a time, so that a worker holds a bounded number of words."""
    found: Counter[str] = Counter()
    for text in chain.from_iterable(batch.text for batch in batches):
        found.update(words_of(text or ""))
        if len(found) > COUNTED_WORDS:
            yield pd.DataFrame(found.items(), columns=["word", "n"])
            found.clear()
    yield pd.DataFrame(found.items(), columns=["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, counted within each task before the shuffle."""
    return docs.select("text").mapInPandas(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Tokenizer:
    """A lexicon compiled from a corpus and shipped to the executors, with its vocabulary."""

    def __init__(self, docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS):
        spark = docs.sparkSession
        with open(vocabulary_path, encoding="utf-8") as file:
            source = file.read()
        self.vocabulary = spark.sparkContext.broadcast(source)
        counts = stored(word_counts(docs).where("n > 1"), "word_counts")
        # The least count that leaves at most ``lexicon_words`` words, so that only those reach the driver.
        above = F.sum("words").over(Window.orderBy(F.desc("n")))
        levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("above", above)
        least = levels.where(F.col("above") <= lexicon_words).agg(F.min("n")).first()[0]
        frequent = counts.where(F.col("n") >= least).collect() if least else []
        known = KnownWords(Vocabulary(source))
        known.learn([row.word for row in frequent])
        self.lexicon = ship(spark, Lexicon.compile({row.word: known[row.word] for row in frequent}))

    def encode_and_decode(self, text):
        """Column of ``(token_ids, decoded)`` for a text column; null counts as empty.

        Some texts at a time are encoded, decoded and sent on, so a worker never holds the
        results of a whole batch.
        """
        name, vocabulary = self.lexicon, self.vocabulary

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = worker_encoder(name, vocabulary)
            for texts in batches:
                for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE):
                    ids = list(encoder.encode(t.as_py() for t in texts[at : at + TEXTS_AT_ONCE]))
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    decoded = pa.array((encoder.decode(i.tolist()) for i in ids), pa.string(), size=len(ids))
                    lists = pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.array([], np.int32))
                    yield pa.StructArray.from_arrays([lists, decoded], ["token_ids", "decoded"])

        udf = F.arrow_udf(run, "struct<token_ids: array<int>, decoded: string>")
        # Otherwise the optimizer would encode once for each use of the ids.
        return udf.asNondeterministic()(text)


def ship(spark: SparkSession, data: bytes) -> str:
    """Put a file into the shared folder and have every executor fetch it; returns its name."""
    path = f"{scratch_path(spark, 'lexicon')}-{os.urandom(8).hex()}.bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to every document; columns of these names are replaced.

    Null and empty texts get no ids and an empty decoded text. Repeated rows stay.
    """
    result = Tokenizer(docs, vocabulary_path).encode_and_decode(F.col("text"))
    # The temporary column's name cannot be one of the documents' own.
    name = "_".join(["encoded", *docs.columns])
    encoded = docs.withColumn(name, result)
    return encoded.withColumns({c: F.col(f"`{name}`.{c}") for c in ("token_ids", "decoded")}).drop(name)


def encode_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return digests(encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
