"""Toxicity scores learned from document labels alone.

A document is a bag of sentences and is toxic when any of them is. Sentence scores
are joined by noisy-or, 1 - prod(1 - p), so the weights of words are learned from
labels of whole documents, and the same weights then locate the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from .samples import fold, free_name, sample_per_class

#: Labelled documents of each class that a model is fitted on.
SAMPLE = 3000
#: Log odds of a sentence with no telling word.
BIAS = -12.0
#: Letters of the beginnings of words that count beside whole words; they catch inflected forms.
STEMS = (4, 5, 6)
ITERATIONS = 200
#: Score from which a document counts as toxic.
THRESHOLD = 0.7

_SENTENCE = re.compile(r"[.!?\n]+")
_MARKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def words(text: str) -> list[str]:
    """Words of a text in lower case, without ASCII marks and digits."""
    return text.lower().encode("utf-8", "replace").translate(_MARKS).decode("utf-8", "replace").split()


def features(word: str) -> list[str]:
    """The word, and its beginnings marked by an asterisk."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def fit_weights(docs: Iterable[tuple[str, int]]) -> dict[str, float]:
    """Weights of words and word beginnings, from (text, 0 or 1) pairs.

    Only features that are commoner in toxic documents take part; gradient descent on the
    noisy-or likelihood with a lasso penalty keeps the few that explain the labels.
    """
    ids: dict[str, int] = {}
    of_word: dict[str, tuple[int, ...]] = {}
    found, sizes, owner, labels = array("i"), array("i"), array("i"), array("d")
    seen = (Counter(), Counter())
    for d, (text, y) in enumerate(docs):
        labels.append(y)
        own: set[int] = set()
        for s in _SENTENCE.split(text):
            told: set[int] = set()
            for w in set(words(s)):
                if w not in of_word:
                    of_word[w] = tuple(ids.setdefault(f, len(ids)) for f in features(w))
                told.update(of_word[w])
            found.extend(told)
            sizes.append(len(told))
            owner.append(d)
            own |= told
        seen[int(y)].update(own)
    labels = np.array(labels)
    positives, negatives = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    names = sorted(f for f, i in ids.items()
                   if seen[1][i] >= 2 and seen[1][i] / positives > 3 * (seen[0][i] + 0.5) / negatives)
    if not names:
        return {}
    column = np.full(len(ids), -1, np.int32)
    column[[ids[f] for f in names]] = np.arange(len(names))
    c = column[np.array(found)]
    sentence = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[c >= 0]
    c = c[c >= 0]
    told_by, row = np.unique(sentence, return_inverse=True)
    doc = np.array(owner)[told_by]
    weights, total = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(ITERATIONS):
        z = BIAS + np.bincount(row, weights[c], len(doc))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.minimum(np.bincount(doc, np.logaddexp(0, z), len(labels)), 500))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-12), 1.0)
        gradient = np.bincount(c, (pull[doc] * p)[row], len(names)) / len(labels)
        total += gradient**2
        step = 1.0 / np.sqrt(total)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 1e-5 * np.minimum(step, 1e4), 0)
    return {f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}


class Scorer:
    """Scores texts with fitted weights; remembers the weight of each word it met."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.met = weights, {}

    def weight(self, word: str) -> float:
        found = self.met.get(word)
        if found is None:
            if len(self.met) > 500_000:
                self.met.clear()
            found = self.met[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def sentence_scores(self, text: str) -> list[tuple[str, float]]:
        """Each sentence and its probability of being toxic."""
        out = []
        for s in _SENTENCE.split(text):
            names = {f for w in set(words(s)) if self.weight(w) for f in features(w)}
            out.append((s, 1 / (1 + np.exp(-BIAS - sum(self.weights.get(f, 0.0) for f in names)))))
        return out

    def score(self, text: str | None) -> float:
        """Noisy-or of the sentence scores."""
        if not text or not any(self.weight(w) for w in set(words(text))):
            return 0.0  # no sentence has a telling word
        return float(1 - np.exp(sum(np.log1p(-min(p, 1 - 1e-15)) for _, p in self.sentence_scores(text))))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample: int = SAMPLE) -> dict[str, float]:
    """Weights fitted on at most ``sample`` labelled documents of each class. Rows without text or label are left out."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = sample_per_class(rows.where("text IS NOT NULL AND label IN (0, 1)"), "label", ["key", "text"], sample)
    return fit_weights((r.text, r.label) for r in rows.orderBy("label", "key", "text").toLocalIterator())


def score_toxicity(docs: DataFrame, weights: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences`` (those scored at least one half) added.

    NULL and empty texts score 0 and have no such sentence; repeated rows stay; columns with
    those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = docs.drop("toxicity", "toxic_sentences")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Scorer(shared.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            scores = [tool.score(t) for t in texts]
            found = [[s.strip() for s, p in tool.sentence_scores(t) if p >= 0.5] if x > 0.1 else []
                     for t, x in zip(texts, scores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                [*batch.schema.names[:-1], "toxicity", "toxic_sentences"])

    return kept.withColumn(free_name(kept, "_text"), docs[text]).mapInArrow(
        run, kept.schema.add("toxicity", "double").add("toxic_sentences", ArrayType(StringType())))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them.

    Columns: ``doc_id``, ``held_out`` (in the third that nothing is learned from), ``score``,
    ``predicted`` (1 from a score of 0.7) and ``toxic_sentences``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = fold(F.col("doc_id"), 3) == 1
    texts = docs.select("doc_id", "text").where(~held_out)
    drawn = sample_per_class(labels.where(~held_out & F.col("toxic").isin(0, 1)), "toxic", ["doc_id"], SAMPLE)
    weights = fit_toxicity(texts.join(F.broadcast(drawn), "doc_id"))
    return score_toxicity(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")
