"""The network's loss and gradient, summed over blocks of rows, and its way into MLlib's model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pitwall.operators import models, network

LAYERS = [3, 5, 4, 2]


@pytest.fixture(scope="module")
def rows(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(700, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    return spark.createDataFrame([(*map(float, v), int(k), i % 7 == 0) for i, (v, k) in enumerate(zip(x, y))],
                                 "a double, b double, c double, y int, late boolean").repartition(3).persist()


def start(rows):
    return network.unfitted(rows.sparkSession, LAYERS, "v", "y", seed=1).weights.toArray()


def log_loss(model, rows):
    scored = model.transform(VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(rows))
    return float(np.mean([-np.log(r.probability[r.y]) for r in scored.select("probability", "y").collect()]))


def test_one_pass_gives_both_losses_of_mllibs_network_and_the_gradient(rows):
    blocks = network.pack_rows(rows, ["a", "b", "c"], "y", F.col("late"))
    weights = start(rows)
    loss, slope, held = network.mean_losses(blocks, weights, LAYERS)
    model = network.unfitted(rows.sparkSession, LAYERS, "v", "y", initialWeights=Vectors.dense(weights))
    assert loss == pytest.approx(log_loss(model, rows.filter("NOT late")), abs=1e-9)
    assert held == pytest.approx(log_loss(model, rows.filter("late")), abs=1e-9)
    for i in (0, 17, len(weights) - 1):
        moved = weights.copy()
        moved[i] += 1e-5
        assert (network.mean_losses(blocks, moved, LAYERS)[0] - loss) / 1e-5 == pytest.approx(slope[i], abs=1e-4)


def test_descent_lowers_the_loss_every_time_and_learns(rows):
    blocks = network.pack_rows(rows, ["a", "b", "c"], "y", F.lit(False))
    steps = network.descend(lambda w: network.mean_losses(blocks, w, LAYERS), start(rows))
    losses = [loss for (_, (loss, _, _)), _ in zip(steps, range(60))]
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.3


def test_no_rows_to_learn_from_is_an_error(rows):
    blocks = network.pack_rows(rows.filter("a > 100"), ["a", "b", "c"], "y", F.lit(False))
    with pytest.raises(ValueError, match="no rows"):
        network.mean_losses(blocks, start(rows), LAYERS)


def test_training_that_cannot_improve_keeps_its_weights(rows, monkeypatch):
    flat = lambda blocks, weights, layers: (1.0, np.zeros(len(weights)), 1.0)
    monkeypatch.setattr(models, "mean_losses", flat)
    model = models.train_mlp(rows.withColumn("race_date", F.current_date()), ["a", "b", "c"], "y", hidden=(5, 4))
    assert model.stages[-1].weights.toArray() == pytest.approx(
        network.unfitted(rows.sparkSession, LAYERS, "v", "y", seed=models.SEED).weights.toArray())


def test_packed_rows_are_kept_while_training_and_no_longer(rows, monkeypatch):
    kept, judge = [], models.mean_losses

    def watched(blocks, weights, layers):
        kept.append(blocks)
        assert blocks.is_cached
        return judge(blocks, weights, layers)

    monkeypatch.setattr(models, "mean_losses", watched)
    models.train_mlp(rows.withColumn("race_date", F.current_date()), ["a", "b", "c"], "y", hidden=(5, 4), max_iter=3)
    assert kept and not kept[0].is_cached
