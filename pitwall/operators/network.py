"""Fitting a feed-forward network to rows of any number.

Rows are packed once into blocks of numbers. For each set of weights to judge, every task streams
its blocks and sums loss and gradient over whole blocks at a time; only those sums and the weights
reach the Spark driver. The fitted weights go into MLlib's own network, which scores and is saved.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Rows that are multiplied at once; their hidden units fit a processor's cache.
BLOCK_ROWS = 256


def pack_rows(rows: DataFrame, inputs: Sequence[str], label: str, held: Column) -> RDD:
    """``inputs`` and ``label`` of many rows in each row, as packed doubles, apart for rows where ``held`` is true.

    They stay in memory, or on disk for lack of it, until the caller calls ``unpersist``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            parts = [(h, own[i:i + BLOCK_ROWS]) for h in (False, True) for own in [values[values[:, 0] == h, 1:]]
                     for i in range(0, len(own), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in parts], pa.bool_()),
                                              pa.array([p.tobytes() for _, p in parts], pa.binary())], ["held", "block"])

    numbers = rows.select(*[c.cast("double") for c in (F.coalesce(held, F.lit(False)), *map(F.col, inputs), F.col(label))])
    packed = numbers.toDF(*[f"c{i}" for i in range(len(inputs) + 2)]).mapInArrow(pack, "held boolean, block binary")
    # a task that sums up blocks needs no more memory for more of them, so there are as many as cores
    stored = materialize(packed, "network-rows").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    # blocks are kept as Python wrote them: to turn them from a table's rows each time takes longer than to judge weights
    return stored.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)


def unpack_weights(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, in the order in which MLlib keeps them."""
    parts, at = [], 0
    for m, n in zip(layers, layers[1:]):
        parts.append((weights[at:at + m * n].reshape(m, n), weights[at + m * n:at + m * n + n]))
        at += m * n + n
    return parts


def block_loss(weights: np.ndarray, layers: Sequence[int], values: np.ndarray, learn: bool) -> tuple[float, np.ndarray | None]:
    """Log loss summed over the rows of ``values`` (inputs, then the class), and with ``learn`` its gradient.
    Hidden units are sigmoid, the last layer is softmax."""
    parts = unpack_weights(weights, layers)
    states, classes = [values[:, :-1]], values[:, -1].astype(int)
    with np.errstate(over="ignore"):
        for matrix, offset in parts[:-1]:
            states.append(1 / (1 + np.exp(-(states[-1] @ matrix + offset))))
    out = states[-1] @ parts[-1][0] + parts[-1][1]
    out -= out.max(1, keepdims=True)
    out -= np.log(np.exp(out).sum(1, keepdims=True))
    own = np.arange(len(out)), classes
    loss = -out[own].sum()
    if not learn:
        return loss, None
    back, slopes = np.exp(out), []
    back[own] -= 1
    for (matrix, _), state in zip(parts[::-1], states[::-1]):
        slopes += [back.sum(0), (state.T @ back).ravel()]
        if state is not states[0]:
            back = back @ matrix.T * state * (1 - state)
    return loss, np.concatenate(slopes[::-1])


def mean_losses(blocks: RDD, weights: np.ndarray, layers: Sequence[int]) -> tuple[float, np.ndarray, float]:
    """Mean log loss of the rows to learn from, its gradient, and the mean log loss of held-out rows (0 without any)."""
    shared = blocks.context.broadcast(weights)

    def add(rows: Iterator[tuple[bool, bytes]]) -> Iterator[np.ndarray]:
        weights = shared.value
        sums = np.zeros(len(weights) + 4)  # rows and loss to learn from, the same held out, gradient
        for held, block in rows:
            values = np.frombuffer(block).reshape(-1, layers[0] + 1)
            loss, slope = block_loss(weights, layers, values, not held)
            sums[2 * held:2 * held + 2] += len(values), loss
            if not held:
                sums[4:] += slope
        yield sums

    sums = sum(blocks.mapPartitions(add).collect())
    shared.unpersist()
    if np.ndim(sums) == 0 or not sums[0]:
        raise ValueError("there are no rows to learn from")
    return sums[1] / sums[0], sums[4:] / sums[0], sums[3] / max(sums[2], 1)


def descend(measure: Callable[[np.ndarray], tuple], weights: np.ndarray, memory: int = 10) -> Iterator[tuple[np.ndarray, tuple]]:
    """The given weights and those after each L-BFGS iteration, with what ``measure`` returns for them: the loss to lower, its
    gradient and whatever else. Ends where no step lowers the loss."""
    now, changes = measure(weights), deque(maxlen=memory)
    yield weights, now
    while True:
        step, shares = -now[1], []
        for moved, bent in reversed(changes):
            shares.append(moved @ step / (moved @ bent))
            step = step - shares[-1] * bent
        if changes:
            moved, bent = changes[-1]
            step = step * (moved @ bent) / (bent @ bent)
        else:
            step = step / max(np.linalg.norm(step), 1e-12)
        for (moved, bent), share in zip(changes, reversed(shares)):
            step = step + (share - bent @ step / (moved @ bent)) * moved
        length, fall = 1.0, now[1] @ step
        while not (after := measure(weights + length * step))[0] < now[0] + 1e-4 * length * fall:
            length /= 4
            if length < 1e-6:
                return
        moved, bent = length * step, after[1] - now[1]
        if moved @ bent > 1e-12 * (bent @ bent):
            changes.append((moved, bent))
        weights, now = weights + moved, after
        yield weights, now


def unfitted(spark: SparkSession, layers: Sequence[int], features: str, label: str, **start) -> MultilayerPerceptronClassificationModel:
    """MLlib's network before any iteration: with given ``initialWeights``, or random ones by ``seed``."""
    row = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], [features, label])
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=list(layers), maxIter=0, **start).fit(row)
