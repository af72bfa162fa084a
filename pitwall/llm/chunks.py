"""Corpus-wide facts without one shuffled row per word.

Documents are dealt into chunks of bounded size. A chunk sends what it holds (hashes of
words, shingles or windows, each once) in packed blocks, one for each range of hash values;
the task of a range sees every chunk that holds a value and answers those chunks. A value
that every document has is thus sent once per chunk, so common values make no task large.
Where there are very many chunks, blocks travel through relays (see :class:`Routes`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one chunk. Larger chunks send fewer, larger blocks and need more memory.
CHUNK_BYTES = 12_000_000


#: Chunks up to which each sends one row to every range. With 12 MB a chunk and more of them, such rows get
#: shorter than a few kilobytes, and relays are cheaper.
FANOUT = 4096
#: Columns of every table that travels between chunks and ranges.
BLOCK = "stop int, senders binary, hashes binary"


def deal(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, Routes]:
    """``docs`` with a leading ``_chunk`` column, and the routes between chunks, whose number follows the volume of text.

    The chunk depends on key and text only, so a recomputed row lands in the same one.
    """
    volume = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    routes = Routes.between(-(-volume // CHUNK_BYTES))
    place = F.pmod(F.xxhash64(F.col(key), F.octet_length(text), F.substring(text, 1, 64)), F.lit(routes.chunks))
    return docs.select(place.cast("int").alias("_chunk"), "*"), routes


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text in UTF-8; words are runs without ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Rolling:
    """Hashes of every run of ``length`` words, from hashes of the words."""

    def __init__(self, words: np.ndarray, base: int):
        n = len(words)
        up = np.cumprod(np.full(n, base, np.uint64)) if n else words
        self.down = np.cumprod(np.full(n, pow(base, -1, 2**64), np.uint64)) if n else words
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])

    def runs(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts])


def first_of_groups(*columns: np.ndarray) -> np.ndarray:
    """Of sorted columns, which rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def once_or_twice(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Sorted ``hashes``: each once, and once more where two owners have it."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    start = np.flatnonzero(first_of_groups(hashes))
    end = np.append(start[1:], len(hashes))[:len(start)] - 1
    return np.repeat(hashes[start], 1 + (owners[start] != owners[end]))


def unpack(table: pa.Table, name: str, dtype: type = np.uint64) -> np.ndarray:
    """All values of a packed column, row after row."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def senders(table: pa.Table) -> np.ndarray:
    """For every packed hash of a table of blocks, the chunk that sent it."""
    return unpack(table, "senders", np.int32)


def pack(stops: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each distinct stop, with the values meant for it as packed bytes."""
    order = np.argsort(stops, kind="stable")
    names, starts = np.unique(stops[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    packed = {"stop": pa.array(names, pa.int32())}
    for name, values in columns.items():
        own = values[order]
        packed[name] = pa.array([own[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.table(packed)


@dataclass(frozen=True)
class Routes:
    """Ways from chunks to ranges of hash values, and back.

    Up to ``FANOUT`` chunks send one row to each of as many ranges. With more, the rows would grow with the
    square of the text. Then chunks and ranges form groups of ``side``, the square root of their number, and a
    relay for each pair of groups takes what these chunks have for these ranges and sorts it by range; answers
    come back through relays too. Each task then handles about ``side`` rows, and a relay holds no more than a
    chunk sends. Tables on the way have the columns ``stop`` (where a row goes), ``senders``, ``hashes`` and
    further packed values.
    """

    chunks: int
    side: int = 0

    @classmethod
    def between(cls, chunks: int) -> Routes:
        chunks = max(1, int(chunks))
        return cls(chunks, math.isqrt(chunks - 1) + 1 if chunks > FANOUT else 0)

    def range_of(self, hashes: np.ndarray) -> np.ndarray:
        ranges = self.side**2 or self.chunks
        return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)

    def _relay(self, chunks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return chunks // self.side * self.side + self.range_of(hashes) // self.side

    def ask(self, chunk: int, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
        """What a chunk sends: ``hashes`` and arrays beside them."""
        own = np.full(len(hashes), chunk, np.int32)
        return pack(self._relay(own, hashes) if self.side else self.range_of(hashes), senders=own, hashes=hashes, **more)

    def answer(self, chunks: np.ndarray, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
        """What a range tells the chunks that asked."""
        return pack(self._relay(chunks, hashes) if self.side else chunks, senders=chunks, hashes=hashes, **more)

    def _forward(self, rows: DataFrame, next_stop: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        if not self.side:
            return rows

        def sort(table: pa.Table) -> pa.Table:
            stops = next_stop(table)
            packed = {name: b"".join(table.column(name).to_pylist()) for name in table.column_names if name != "stop"}
            return pack(stops, **{name: np.frombuffer(data, f"V{len(data) // len(stops)}") for name, data in packed.items()})

        return rows.groupBy("stop").applyInArrow(sort, rows.schema)

    def to_ranges(self, asked: DataFrame) -> DataFrame:
        """Rows made by :meth:`ask`, with ranges as stops."""
        return self._forward(asked, lambda table: self.range_of(unpack(table, "hashes")))

    def to_chunks(self, answered: DataFrame) -> DataFrame:
        """Rows made by :meth:`answer`, with chunks as stops."""
        return self._forward(answered, senders)

    def shared(self, asked: DataFrame) -> DataFrame:
        """Hashes that were sent more than once, for each chunk that sent them, with how often (``counts``)."""

        def count(table: pa.Table) -> pa.Table:
            hashes, chunks = unpack(table, "hashes"), senders(table)
            _, which, held = np.unique(hashes, return_inverse=True, return_counts=True)
            several = held[which] > 1
            return self.answer(chunks[several], hashes[several], counts=held[which[several]].astype(np.int64))

        return self.to_chunks(self.to_ranges(asked).groupBy("stop").applyInArrow(count, f"{BLOCK}, counts binary"))


class Lookup:
    """Finds many hashes among known ones; most misses end at a small bit table."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        bits = min(26, max(10, len(hashes).bit_length() + 3))
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[(hashes >> self.shift).astype(np.int64)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``wanted`` that are known, and where each is among the known ones."""
        maybe = np.flatnonzero(self.table[(wanted >> self.shift).astype(np.int64)])
        at = np.searchsorted(self.hashes, wanted[maybe])
        hit = at < len(self.hashes)
        maybe, at = maybe[hit], at[hit]
        hit = self.hashes[at] == wanted[maybe]
        return maybe[hit], self.order[at[hit]]
