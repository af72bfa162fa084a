"""Fitting a logistic regression to rows of any number by Newton's method.

Each pass over packed rows sums loss, gradient and curvature, a matrix with a row per input, and only
those sums reach the Spark driver. A step that knows the curvature gets to the optimum in some ten
passes, also where inputs say nearly the same; a search by gradients alone takes hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD


def summed_loss(blocks: RDD, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss summed over all rows, its gradient and its curvature. The last of ``weights`` is the intercept."""
    shared, size = blocks.context.broadcast(weights), len(weights)

    def add(rows: Iterator[tuple[bool, bytes]]) -> Iterator[np.ndarray]:
        weights = shared.value
        sums = np.zeros(1 + size + size * size)
        for _, block in rows:
            values = np.frombuffer(block).reshape(-1, size).copy()
            label = values[:, -1].copy()
            values[:, -1] = 1
            out = values @ weights
            chance = np.exp(-np.logaddexp(0, -out))
            sums[0] += (np.logaddexp(0, out) - label * out).sum()
            sums[1:size + 1] += (chance - label) @ values
            sums[size + 1:] += ((values * (chance * (1 - chance))[:, None]).T @ values).ravel()
        yield sums

    sums = sum(blocks.mapPartitions(add).collect())
    shared.unpersist()
    return sums[0], sums[1:size + 1], sums[size + 1:].reshape(size, size)


def fit_weights(blocks: RDD, start: np.ndarray, penalty: float, max_iter: int) -> np.ndarray:
    """The weights that minimise the summed log loss plus ``penalty / 2`` times their squares, the intercept's left out."""
    own = np.append(np.full(len(start) - 1, penalty), 0.0)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, bend = summed_loss(blocks, weights)
        return loss + own @ weights**2 / 2, slope + own * weights, bend + np.diag(own)

    weights, now = start, measure(start)
    for _ in range(max_iter):
        step = np.linalg.lstsq(now[2], -now[1])[0]
        fall, length = -now[1] @ step, 1.0
        if not fall > 1e-10 * now[0]:
            break
        while not (after := measure(weights + length * step))[0] < now[0] - 1e-4 * length * fall:
            length /= 2
            if length < 1e-6:
                return weights
        weights, now = weights + length * step, after
    return weights
