"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A word is encoded by keeping the merge rank of every adjacent pair of symbols in
a segment tree. The root gives the lowest rank; walking down to the left gives
the leftmost pair that has it. A merge changes three leaves, each mended in
logarithmic time, so a word of n symbols costs O(n log n) however long it is.
The trees of many words of one width are rows of one array and merge in step.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Rank of a pair that no merge joins.
NO_MERGE = np.int32(2**31 - 1)
#: Encoded words kept by one Python worker from one batch to the next.
WORDS_KEPT = 100_000
#: Characters of text whose distinct words are encoded together.
GROUP_CHARS = 1_000_000
#: Documents whose tokens are held at once.
ROWS = 500


class Merges:
    """Merge rules: for a pair of symbol ids, its rank and the id of the joined symbol."""

    def __init__(self, rules: list[tuple[int, int, int]], symbols: int):
        left, right, joined = np.array(rules or [(0, 0, 0)], np.int64)[: len(rules)].reshape(-1, 3).T
        self.symbols = symbols
        order = np.argsort(left * symbols + right, kind="stable")
        self.keys = np.append((left * symbols + right)[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, 0).astype(np.int32)
        self.joined = np.append(joined[order], 0).astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = left.astype(np.int64) * self.symbols + right
        at = np.searchsorted(self.keys, wanted)
        hit = valid & (self.keys[at] == wanted)
        return np.where(hit, self.ranks[at], NO_MERGE), self.joined[at]


def merge_rows(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge every row of ``symbols`` until no pair of it can be merged: always the pair
    of lowest rank, the leftmost among equals.

    Row i holds ``lengths[i]`` symbol ids; symbols that were merged away become -1.
    """
    rows, n = symbols.shape
    out = symbols.astype(np.int32)
    out[np.arange(n) >= lengths[:, None]] = -1
    if n < 2 or not rows:
        return out
    width = 1 << (n - 2).bit_length()
    tree = np.full((rows, 2 * width), NO_MERGE, np.int32)
    joined = np.zeros((rows, width), np.int32)
    inside = np.arange(1, n) < lengths[:, None]
    tree[:, width:width + n - 1], joined[:, :n - 1] = merges.find(out[:, :-1], out[:, 1:], inside)
    for k in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
    after = np.tile(np.arange(1, n + 1), (rows, 1))
    before = np.tile(np.arange(-1, n - 1), (rows, 1))
    live = np.flatnonzero(tree[:, 1] != NO_MERGE)
    while len(live):
        lowest = tree[live, 1]
        node = np.ones(len(live), np.int64)
        while node[0] < width:
            node *= 2
            node += tree[live, node] != lowest
        i = node - width
        gone = after[live, i]
        following = after[live, gone]
        previous = before[live, i]
        out[live, i] = joined[live, i]
        out[live, gone] = -1
        after[live, i] = following
        more = following < lengths[live]
        right = np.minimum(following, n - 1)
        before[live[more], right[more]] = i[more]
        rank, made = merges.find(out[live, i], out[live, right], more)
        joined[live, i] = made
        tree[live, width + np.minimum(gone, width - 1)] = NO_MERGE
        tree[live, node] = rank
        has = previous >= 0
        left = np.maximum(previous, 0)
        rank, made = merges.find(out[live, left], out[live, i], has)
        tree[live[has], width + left[has]] = rank[has]
        joined[live[has], left[has]] = made[has]
        changed = np.stack([node, width + np.minimum(gone, width - 1), np.where(has, width + left, node)])
        while changed[0, 0] > 1:
            changed >>= 1
            tree[live, changed] = np.minimum(tree[live, 2 * changed], tree[live, 2 * changed + 1])
        live = live[tree[live, 1] != NO_MERGE]
    return out


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the rest for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordCodec:
    """Encoder and decoder of a byte-level BPE vocabulary with word ends, read from
    the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        rules = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = Merges([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in rules], max(self.tokens) + 1)
        letters = byte_letters()
        self.inner = np.array([self.ids[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([self.ids[letters[b] + self.end] for b in range(256)], np.int32)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        # letters that this table of characters has and the standard library's has not yet are no letters here
        letter = regex.compile(r"\p{L}").match
        newer = [i for i in range(0x80, 0x110000) if unicodedata.category(chr(i)) == "Cn" and letter(chr(i))]
        own = set(newer)
        first, last = [c for c in newer if c - 1 not in own], [c for c in newer if c + 1 not in own]
        newer = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last))
        self.first_newer = chr(min(own, default=0x10FFFF))
        self.has_newer = regex.compile(f"[{newer}]" if newer else "(?!)").search
        self.words_newer = regex.compile(pattern.replace(r"\p{L}", rf"\p{{L}}--[{newer}]", 1).replace(
            r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]"), regex.V1).findall
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, tuple[str, str]] = {}
        self.numbers = {i: str(i) for i in self.tokens}

    def words_ids(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word; words of similar length are merged together."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        out: list[list[int]] = [[]] * len(words)
        widths = np.ceil(np.log2(np.maximum(sizes - 1, 1))).astype(int)
        for k in np.unique(widths):
            room = (1 << int(k)) + 1
            rows = np.flatnonzero(widths == k)
            for own in np.array_split(rows, max(1, len(rows) * room // 2_000_000)):
                text = b"".join([data[i].ljust(room, b" ") for i in own])
                raw = np.frombuffer(text, np.uint8).reshape(len(own), room)
                symbols = self.inner[raw]
                at = np.arange(len(own)), sizes[own] - 1
                symbols[at] = self.last[raw[at]]
                merged = merge_rows(symbols, sizes[own], self.merges)
                kept = merged >= 0
                ids, ends = merged[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
                for i, a, b in zip(own.tolist(), [0, *ends], ends):
                    out[i] = ids[a:b]
        return out

    def split_words(self, text: str) -> list[str]:
        if text.isascii() or max(text) < self.first_newer or not self.has_newer(text):
            return self.words(text)
        return self.words_newer(text)

    def pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        out: list[str] = []
        for part in self.at_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(part)
            elif part:
                # a capital sigma lowers to the same letter wherever it stands
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += self.split_words(plain.lower())
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        pieces = [self.pieces(t) for t in texts]
        words = list({w for p in pieces for w in p} - self.special.keys())
        ids = dict(zip(words, self.words_ids(words))) | {w: [i] for w, i in self.special.items()}
        return [[i for w in p for i in ids[w]] for p in pieces]

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by spaces: this vocabulary names no decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def written(self, pieces: set[str]) -> dict[str, tuple[str, str]]:
        """For each word or special token, its ids as text and its decoded text."""
        if len(self.known) > WORDS_KEPT:
            self.known = {w: self.known[w] for w in pieces & self.known.keys()}
        new = list(pieces - self.known.keys())
        ids = self.words_ids(new)
        for word, own in zip(new, ids):
            if word in self.special:
                own = [self.special[word]]
            self.known[word] = (" ".join([self.numbers[i] for i in own]), " ".join([self.tokens[i] for i in own]))
        return self.known

    def code(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text, its decimal token ids joined by a space, and the text they decode to."""
        start = 0
        while start < len(texts):
            end, room = start, GROUP_CHARS
            while end < len(texts) and (end == start or room > 0):
                room -= len(texts[end])
                end += 1
            pieces = [self.pieces(t) for t in texts[start:end]]
            known = self.written({w for p in pieces for w in p})
            for own in pieces:
                found = [known[w] for w in own]
                yield " ".join([f[0] for f in found]), " ".join([f[1] for f in found])
            start = end


_CODECS: dict[int, WordCodec] = {}


def codec(definition: str) -> WordCodec:
    """The codec of a definition, made once in each Python worker."""
    key = hash(definition)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = WordCodec(definition)
    return _CODECS[key]


def definition_of(df: DataFrame, path: str) -> str:
    """Text of a vocabulary file, which may lie on this machine or in any store Spark reads."""
    try:
        with open(path, encoding="utf-8") as f:
            return f.read()
    except OSError:
        return df.sparkSession.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Encode and decode every text.

    Returns one row per input row: the key, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space) and ``decoded_sha256`` (of the decoded text), and
    with ``with_ids`` also ``ids``. A NULL text counts as empty and has
    no tokens; repeated rows stay; other columns are not read. ``vocabulary`` is the
    path of a ``tokenizer.json``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition_of(docs, vocabulary))
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    more = ", ids array<int>" if with_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # this worker may have served another job before
        tool = codec(shared.value)
        slices = (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS))
        for batch in slices:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts, ids, decoded, numbers = [], [], [], []
            for own, text in tool.code(texts):
                counts.append(own.count(" ") + bool(own))
                ids.append(hashlib.sha256(own.encode()).hexdigest())
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
                if with_ids:
                    numbers.append(np.array(own.split(), np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
            names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(numbers, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(
        run, f"`{key}` {key_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string{more}")


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and the text they decode to, as digests.

    ``vocabulary`` defaults to :func:`default_vocabulary`.
    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary or default_vocabulary())
