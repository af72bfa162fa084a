"""Scoring texts with a hidden Markov model of word classes.

Common words are classes of their own; the others are grouped by their last letters. Latent
states emit classes, a class emits its words by their corpus counts, so the product is a
probability over texts. Baum-Welch counts are summed over all partitions of the corpus, and
the scaled forward recursion gives the exact likelihood of each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

from .chunks import BLOCK, deal, senders, unpack
from .samples import fold, sample_per_class

#: Latent states.
STATES = 6
#: Classes of words that are not common.
ENDINGS = 512
#: A word is common when it occurs this often in a megabyte of training text. A word and the
#: space after it take two bytes, so at most 500,000 / COMMON words are.
COMMON = 60
#: Documents that the first estimate is fitted on, and passes over them.
SAMPLE, WARM_PASSES = 1000, 20
#: After that, Baum-Welch passes over every training document until one raises the
#: log-likelihood by no more than this share.
TOLERANCE = 0.001
#: Bytes of text that are read at once in training, and tokens whose states are held at once. Longer texts count as one.
PIECE_BYTES, HELD_TOKENS = 8_000_000, 500_000
#: Hash of the mark that ends every text. No word equals it: words have no white space.
END = xxhash.xxh3_64_intdigest(b"\n")


@dataclass
class Tokens:
    """Texts as numbers: their distinct words, and for each token which of them it is. Every text ends with END."""

    hashes: np.ndarray  # of the distinct words, sorted
    endings: np.ndarray  # class of each distinct word by its last letters
    which: np.ndarray  # token -> distinct word
    sizes: np.ndarray  # tokens of each text

    @classmethod
    def read(cls, texts: list[str | None] | pa.Array) -> Tokens:
        """``texts`` are strings in a list or an Arrow array. Each distinct word is hashed once."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts, pa.string()), "")))
        words, text = split.flatten(), pc.list_parent_indices(split)
        full = pc.not_equal(words, "")  # white space at either end of a text leaves an empty piece
        coded = words.filter(full).dictionary_encode()
        sizes = np.bincount(text.filter(full).to_numpy(), minlength=len(texts)) + 1
        _, offsets, letters = coded.dictionary.buffers()
        ends = np.frombuffer(offsets, np.int32, len(coded.dictionary) + 1).astype(np.int64)
        letters = (letters.to_pybytes() if letters else b"")[:ends[-1]] + b"\n"
        ends = np.append(ends, len(letters))
        distinct = (letters[a:b] for a, b in pairwise(ends.tolist()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(ends) - 1)
        hashes, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        which = np.full(sizes.sum(), place[-1])
        inside = np.ones(len(which), bool)
        inside[np.cumsum(sizes) - 1] = False
        which[inside] = place[coded.indices.to_numpy()]
        starts, ends = np.maximum(ends[:-1], ends[1:] - 3)[first], ends[1:][first]
        letters = np.frombuffer(letters + b"\0\0", np.uint8)
        endings = sum(np.where(starts + k < ends, letters[starts + k].astype(np.int64), 0) << 8 * k for k in range(3))
        return cls(hashes, endings * 2654435761 % 2**32 * ENDINGS >> 32, which, sizes)

    def classes(self, common: np.ndarray) -> np.ndarray:
        """Class of each distinct word; ``common`` holds the sorted hashes of common words."""
        at = np.minimum(np.searchsorted(common, self.hashes), max(len(common) - 1, 0))
        own = common[at] == self.hashes if len(common) else np.zeros(len(self.hashes), bool)
        return np.where(own, ENDINGS + at, self.endings)


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of some ``PIECE_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in pairwise(edges))


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state

    def forward(self, classes: np.ndarray, sizes: np.ndarray, learn: bool = False):
        """Natural log likelihood of each sequence of ``classes`` (end to end, of ``sizes``), and with
        ``learn`` the expected counts of starts, moves and emissions."""
        # texts of like length go together, so that few steps serve few texts
        order = np.argsort(-sizes, kind="stable")
        begins, filled = np.cumsum(sizes) - sizes, np.cumsum(sizes[order])
        out = np.empty(len(sizes))
        counts = [np.zeros_like(x) for x in (self.start, self.moves, self.emits)]
        for own in np.split(order, np.flatnonzero(np.diff(filled // HELD_TOKENS)) + 1):
            out[own], *found = self._together(classes, begins[own], sizes[own], learn)
            for total, more in zip(counts, found):
                total += more
        return (out, *counts) if learn else out

    def _together(self, classes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, learn: bool) -> tuple[np.ndarray, ...]:
        """The same for some of the sequences, longest first, as a tuple; the states of all their tokens are held at once."""
        steps = int(sizes.max(initial=0))
        active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(steps), side="right")
        # the first tokens of all texts, then the second ones, and so on: each step reads one stretch of memory
        if steps:
            classes = classes[np.concatenate([begins[:n] + t for t, n in enumerate(active.tolist())])]
        edges = [0, *np.cumsum(active).tolist()]
        total = np.zeros(len(sizes))
        now = np.tile(self.start, (len(sizes), 1))
        if learn:
            alphas, scales = np.zeros((len(classes), len(self.start))), np.zeros(len(classes))
        for a, b in zip(edges, edges[1:]):
            now = (now[:b - a] @ self.moves if a else now) * self.emits[classes[a:b]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:b - a] += np.log(scale)
            if learn:
                alphas[a:b], scales[a:b] = now, scale
        if not learn:
            return (total,)
        moves, back = np.zeros_like(self.moves), np.ones((0, len(self.start)))
        for a, b in zip(edges[-2::-1], edges[:0:-1]):
            if len(back):
                moves += alphas[a:a + len(back)].T @ back
                back = back @ self.moves.T
            back = np.concatenate([back, np.ones((b - a - len(back), len(self.start)))])
            alphas[a:b] *= back  # from here on the posterior of each state
            back *= self.emits[classes[a:b]] / scales[a:b, None]
        emits = np.stack([np.bincount(classes, g, len(self.emits)) for g in alphas.T], 1)
        return total, alphas[:len(sizes)].sum(0), moves * self.moves, emits

    def updated(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        """The model that the expected counts give; every class keeps some probability in every state."""
        seen = emits.sum(1, keepdims=True) + 0.01
        emits = emits + 10 * seen / seen.sum()
        return Model((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True),
                     emits / emits.sum(0))


def warm_model(texts: list[str], common: np.ndarray) -> Model:
    """First estimate, from pieces of a few texts."""
    own = Tokens.read([" ".join(w[i:i + 100]) for t in texts for w in [t.split()] for i in range(0, len(w), 100)])
    classes = own.classes(common)[own.which]
    random = np.random.default_rng(0)
    seen = np.bincount(classes, minlength=ENDINGS + len(common)) + 0.01
    emits = seen[:, None] * random.uniform(0.5, 1.5, (len(seen), STATES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(0))
    for _ in range(WARM_PASSES if len(classes) else 0):
        model = model.updated(*model.forward(classes, own.sizes, learn=True)[1:])
    return model


def baum_welch(texts: DataFrame, common: np.ndarray, model: Model) -> tuple[Model, float]:
    """One pass over all ``texts`` (one column): each task sums expected counts, Spark sums the tasks'.

    Returns the new model, and the log-likelihood of the texts under the given one.
    """
    shared = texts.sparkSession.sparkContext.broadcast((common, model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, model = shared.value
        start, moves, emits = (np.zeros_like(x) for x in (model.start, model.moves, model.emits))
        likelihood = np.zeros_like(start)  # in the first place
        for batch in batches:
            read = [(own.classes(common).astype(np.int32)[own.which], own.sizes) for own in map(Tokens.read, pieces(batch.column(0)))]
            found = model.forward(*map(np.concatenate, zip(*read)), learn=True)
            start, moves, emits = start + found[1], moves + found[2], emits + found[3]
            likelihood[0] += found[0].sum()
        both = np.concatenate([likelihood[None], start[None], moves, emits])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(both)), pa.int32()), *[pa.array(c) for c in both.T]],
            ["place", *[f"s{k}" for k in range(both.shape[1])]])

    names = [f"s{k}" for k in range(STATES)]
    sums = texts.mapInArrow(count, "place int, " + ", ".join(f"{n} double" for n in names)).groupBy("place").agg(
        *[F.sum(n).alias(n) for n in names]).toPandas().sort_values("place")[names].to_numpy()
    return (model.updated(sums[1], sums[2:STATES + 2], sums[STATES + 2:]), float(sums[0, 0])) if len(sums) else (model, 0.0)


def train(texts: DataFrame, common: np.ndarray, model: Model) -> Model:
    """``model`` after passes over all ``texts``, until their log-likelihood stops rising."""
    before = -np.inf
    while True:
        model, likelihood = baum_welch(texts, common, model)
        if likelihood - before <= TOLERANCE * abs(likelihood):
            return model
        before = likelihood


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, under a model trained on the rows where ``training`` holds.

    Returns one row per input row: the key, ``training``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score`` (by word
    counts alone) and ``score`` (by the hidden Markov model). ASCII letters count as lower case.
    NULL and empty texts are one end. With no training rows every token is unknown.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.coalesce(training, F.lit(False)).alias("_train"))
    dealt, routes = deal(rows, "_key", "_text")
    volume = rows.where("_train").agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    often = max(3, COMMON * volume // 1_000_000)

    def send(table: pa.Table) -> pa.Table:
        own = Tokens.read(table.column("_text").combine_chunks())
        train = np.repeat(table.column("_train").to_numpy(), own.sizes)
        counts = np.bincount(own.which[train], minlength=len(own.hashes))
        return routes.ask(table.column("_chunk")[0].as_py(), own.hashes, counts=counts.astype(np.int64),
                          endings=own.endings.astype(np.int16))

    def add(table: pa.Table) -> pa.Table:
        """Counts of words that several chunks hold go back to those; rows with a negative stop
        hold the sums of one class, and a row without one the common words."""
        hashes, chunks = unpack(table, "hashes"), senders(table)
        counts, endings = unpack(table, "counts", np.int64), unpack(table, "endings", np.int16)
        distinct, first, which, held = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        sums = np.bincount(which, counts, len(distinct)).astype(np.int64)
        several = held[which] > 1
        told = routes.answer(chunks[several], hashes[several], counts=sums[which[several]])
        common = (sums >= often) | (distinct == END)
        kind = endings[first].astype(np.int64)
        rest = ~common & (sums > 0)
        n, v = np.bincount(kind[rest], sums[rest], ENDINGS), np.bincount(kind[rest], minlength=ENDINGS)
        names = pa.array([-1 - k for k in range(ENDINGS)], pa.int32())
        nothing = pa.nulls(ENDINGS, pa.binary())
        number = lambda values: pa.array(values, pa.int64())
        return pa.concat_tables([
            told.append_column("n", pa.nulls(len(told), pa.int64())).append_column("v", pa.nulls(len(told), pa.int64())),
            pa.table([names, nothing, nothing, nothing, number(n.astype(np.int64)), number(v)], told.column_names + ["n", "v"]),
            pa.table([pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()), pa.array([distinct[common].tobytes()], pa.binary()),
                      pa.array([sums[common].tobytes()], pa.binary()), number([0]), number([0])],
                     told.column_names + ["n", "v"])])

    by_chunk = dealt.groupBy("_chunk")
    counted = materialize(
        routes.to_ranges(by_chunk.applyInArrow(send, f"{BLOCK}, counts binary, endings binary"))
        .groupBy("stop").applyInArrow(add, f"{BLOCK}, counts binary, n bigint, v bigint"), "word-counts")
    tops = counted.where("stop IS NULL").select("hashes", "counts").toPandas()
    common = np.frombuffer(b"".join(tops.hashes), np.uint64)
    common_counts = np.frombuffer(b"".join(tops.counts), np.int64)[np.argsort(common)]
    common = np.sort(common)
    sums = counted.where("stop < 0").groupBy("stop").agg(F.sum("n"), F.sum("v")).toPandas().to_numpy()
    class_n, class_v = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for place, n, v in sums.tolist():
        class_n[int(-1 - place)], class_v[int(-1 - place)] = n, v
    tokens = int(class_n.sum() + common_counts.sum())
    distinct = int(class_v.sum() + (common_counts > 0).sum())
    learned = rows.where("_train").select("_key", "_text")
    drawn = sample_per_class(learned.select("_key", F.lit(0).alias("_one")).where("_key IS NOT NULL"), "_one", ["_key"], SAMPLE)
    sample = learned.join(F.broadcast(drawn.select("_key").distinct()), "_key").where("_text IS NOT NULL")
    model = warm_model([r._text for r in sample.orderBy("_key", "_text").toLocalIterator()], common)
    if tokens:
        model = train(learned.select("_text"), common, model)
    shared = docs.sparkSession.sparkContext.broadcast((common, model, class_n, class_v))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        common, model, class_n, class_v = shared.value
        own = Tokens.read(left.column("_text").combine_chunks())
        train = np.repeat(left.column("_train").to_numpy(), own.sizes)
        counts = np.bincount(own.which[train], minlength=len(own.hashes))
        if right.num_rows:
            counts[np.searchsorted(own.hashes, unpack(right, "hashes"))] = unpack(right, "counts", np.int64)
        classes = own.classes(common)
        rare = classes < ENDINGS
        kind = np.where(rare, classes, 0)
        inside = np.where(rare, np.log10((counts + 1) / (class_n[kind] + class_v[kind] + 1)), 0.0)
        text = np.repeat(np.arange(len(own.sizes)), own.sizes)
        each = lambda values: np.bincount(text, values[own.which], len(own.sizes))
        base = each(np.log10((counts + 1) / (tokens + distinct + 1)))
        likelihood = model.forward(classes[own.which], own.sizes) / np.log(10) + each(inside)
        return pa.table([left.column("_key"), left.column("_train"), pa.array(own.sizes),
                         pa.array(each(counts > 0).astype(np.int64)), pa.array(np.full(len(own.sizes), tokens)),
                         pa.array(base), pa.array(likelihood)],
                        [key, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    mine = routes.to_chunks(counted.where("stop >= 0").select("stop", "senders", "hashes", "counts"))
    return by_chunk.cogroup(mine.groupBy("stop")).applyInArrow(
        score, f"`{key}` {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document's text is, learned from six sevenths of the documents.

    Columns: ``doc_id``, ``held_out`` (in the seventh that nothing is learned from), ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score``, ``score`` (both log10).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
