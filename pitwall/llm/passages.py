"""Removing passages that repeat across documents.

A word goes when a window of 50 consecutive words covers it that also starts in a document
with a smaller id. Hashing every window of a corpus would send as many values as it has
words. Instead each document hashes shorter runs, its anchors, only at positions whose
remainder by a period lies in a difference cover: any two positions share an offset below
the period at which both remainders are in the cover, so any repeated window holds an
anchor at the same place in both texts. Only windows around anchors that two documents
share are then hashed in full and compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import BLOCK, Lookup, Rolling, deal, first_of_groups, once_or_twice, senders, unpack, word_hashes

#: Words of a window.
WINDOW = 50
#: Every remainder by PERIOD is a difference of two members of COVER.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
#: Odd bases of two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LAST = np.iinfo(np.int64).max


class Texts:
    """Word hashes of the texts of one chunk, end to end."""

    def __init__(self, table: pa.Table, key: str, text: str):
        self.data = [t.encode("utf-8", "replace") if t else b"" for t in table.column(text).to_pylist()]
        self.keys = np.array([_LAST if k is None else k for k in table.column(key).to_pylist()], np.int64)
        own = [word_hashes(d) for d in self.data]
        self.sizes = np.array([len(w) for w in own], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.words = np.concatenate(own) if own else np.zeros(0, np.uint64)
        self.doc = np.repeat(np.arange(len(own)), self.sizes)
        self.place = np.arange(len(self.words)) - (self.ends - self.sizes)[self.doc]
        self.left = self.sizes[self.doc] - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors start, and their hashes."""
        length = WINDOW - PERIOD + 1
        chosen = np.isin(np.arange(PERIOD), COVER)[self.place % PERIOD]
        starts = np.flatnonzero(chosen & (self.left >= length) & (self.sizes[self.doc] >= WINDOW))
        return starts, Rolling(self.words, BASES[0]).runs(starts, length)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by what is left of it, and ``n_words``, ``n_removed`` and ``kept_sha256`` added.

    ``key`` holds integers. Texts that lose nothing stay as they are; else the white space after
    a removed word goes with it. ``kept_sha256`` digests the kept words joined by one space. A
    NULL text has no words. Rows with equal keys never remove each other's words; a NULL key
    counts as larger than all others. Windows are judged on the input. Added columns replace
    input columns of the same names.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256", "_chunk")
    dealt, routes = deal(docs, key, text)
    by_chunk = dealt.groupBy("_chunk")

    def send_anchors(table: pa.Table) -> pa.Table:
        own = Texts(table, key, text)
        starts, hashes = own.anchors()
        return routes.ask(table.column("_chunk")[0].as_py(), once_or_twice(hashes, own.keys[own.doc[starts]]))

    def send_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            none = np.zeros(0, np.uint64)
            return routes.ask(0, none, check=none, least=none, most=none)
        own = Texts(left, key, text)
        starts, hashes = own.anchors()
        hit, _ = Lookup(np.unique(unpack(right, "hashes"))).find(hashes)
        marks = np.zeros(len(own.words) + 1, np.int64)
        marks[starts[hit] + 1] = 1
        marks = np.cumsum(marks)
        at = np.arange(len(own.words))
        near = marks[np.minimum(at + PERIOD, len(own.words))] > marks[at]
        at = np.flatnonzero(near & (own.left >= WINDOW))
        first, check = (Rolling(own.words, b).runs(at, WINDOW) for b in BASES)
        keys = own.keys[own.doc[at]]
        order = np.lexsort((keys, check, first))
        first, check, keys = first[order], check[order], keys[order]
        new = np.flatnonzero(first_of_groups(first, check))
        last = np.append(new[1:], len(keys))[:len(new)] - 1
        return routes.ask(left.column("_chunk")[0].as_py(), first[new], check=check[new], least=keys[new], most=keys[last])

    def earliest(table: pa.Table) -> pa.Table:
        hashes, check, chunks = unpack(table, "hashes"), unpack(table, "check"), senders(table)
        least, most = unpack(table, "least", np.int64), unpack(table, "most", np.int64)
        order = np.lexsort((least, check, hashes))
        group = np.cumsum(first_of_groups(hashes[order], check[order])) - 1
        lowest = least[order][first_of_groups(group)][group]
        told = lowest < most[order]
        return routes.answer(chunks[order][told], hashes[order][told], check=check[order][told], least=lowest[told])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Texts(left, key, text)
        covered = np.zeros(len(own.words) + 1, np.int64)
        if right.num_rows:
            at = np.flatnonzero(own.left >= WINDOW)
            known = Lookup(unpack(right, "hashes"))
            hit, _ = known.find(Rolling(own.words, BASES[0]).runs(at, WINDOW))
            at = at[hit]
            pairs = np.stack([unpack(right, "hashes"), unpack(right, "check")], 1)
            ids = {p: k for p, k in zip(map(tuple, pairs.tolist()), unpack(right, "least", np.int64).tolist())}
            found = zip(*(Rolling(own.words, b).runs(at, WINDOW).tolist() for b in BASES))
            lowest = np.array([ids.get(p, _LAST) for p in found], np.int64)
            at = at[lowest < own.keys[own.doc[at]]]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + WINDOW, -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.bincount(own.doc[gone], minlength=len(own.data))
        texts, digests = left.column(text).to_pylist(), []
        for i, data in enumerate(own.data):
            if not removed[i]:
                digests.append(hashlib.sha256(b" ".join(data.split())).hexdigest())
                continue
            drop = gone[own.ends[i] - own.sizes[i]:own.ends[i]].tolist()
            digests.append(hashlib.sha256(b" ".join([w for w, d in zip(data.split(), drop) if not d])).hexdigest())
            begins = [m.start() for m in _WORD.finditer(data)] + [len(data)]
            kept = [data[a:b] for a, b, d in zip(begins, begins[1:], drop) if not d]
            texts[i] = (data[:begins[0]] + b"".join(kept)).decode().rstrip()
        out = left.drop_columns(["_chunk"])
        out = out.set_column(out.column_names.index(text), text, pa.array(texts, out.schema.field(text).type))
        return (out.append_column("n_words", pa.array(own.sizes, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64()))
                .append_column("kept_sha256", pa.array(digests, pa.string())))

    anchors = routes.shared(by_chunk.applyInArrow(send_anchors, BLOCK))
    windows = by_chunk.cogroup(anchors.groupBy("stop")).applyInArrow(
        send_windows, f"{BLOCK}, check binary, least binary, most binary")
    known = routes.to_chunks(routes.to_ranges(windows).groupBy("stop").applyInArrow(
        earliest, f"{BLOCK}, check binary, least binary"))
    schema = docs.schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return by_chunk.cogroup(known.groupBy("stop")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when passages seen in an earlier one go.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
