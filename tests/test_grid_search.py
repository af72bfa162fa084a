"""The boosted-tree grid search: shared fits give the same scores as separate ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import models as ml

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def train(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(240, 3))
    y = (x[:, 0] * x[:, 1] + 0.3 * r.normal(size=240) > 0.3).astype(int)
    rows = [(1, 2024, "r", f"d{i}", *map(float, v), int(k)) for i, (v, k) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "series_id int, year int, race_name string, driver_abbreviation string, a double, b double, c double, on_podium int")


def test_leading_rounds_equal_a_shorter_fit(train):
    data = ml._assembler(INPUTS).transform(train)
    fit = lambda n: ml.boosted_estimator(maxIter=n, maxDepth=3, subsamplingRate=0.8).fit(data)
    probability = lambda model: [r.probability[1] for r in model.transform(data).orderBy("driver_abbreviation").collect()]
    long, short = fit(6), fit(3)
    assert probability(ml.leading_rounds(long, 3)) == pytest.approx(probability(short), abs=1e-12)
    assert probability(ml.leading_rounds(long, 3)) != pytest.approx(probability(long), abs=1e-3)


def test_every_candidate_is_scored_as_by_separate_fits(train):
    grid = {"maxDepth": [1, 3], "stepSize": [0.3], "maxIter": [2, 5], "subsamplingRate": [1.0]}
    model, candidates = ml.grid_search(train, INPUTS, grid=grid, folds=2)
    data = ml._assembler(INPUTS).transform(ml.stratified_folds(train, 2)).persist()
    assert len(candidates) == 4 and [c["f1"] for c in candidates] == sorted((c["f1"] for c in candidates), reverse=True)
    for c in candidates:
        own = []
        for fold in (0, 1):
            fitted = ml.boosted_estimator(**{k: v for k, v in c.items() if k != "f1"}).fit(data.filter(F.col("fold") != fold))
            rows = [(r.on_podium, r.prediction) for r in fitted.transform(data.filter(F.col("fold") == fold)).collect()]
            hits = sum(y == p == 1 for y, p in rows)
            own.append(2 * hits / (sum(y for y, _ in rows) + sum(p for _, p in rows)))
        assert c["f1"] == pytest.approx(sum(own) / 2)
    assert model.stages[-1].getNumTrees == candidates[0]["maxIter"]


def test_boosted_trees_need_no_cached_nodes(train):
    data = ml._assembler(INPUTS).transform(train)
    plain, cached = (ml.boosted_estimator(maxIter=4, maxDepth=4, subsamplingRate=0.8) for _ in range(2))
    assert not plain.getCacheNodeIds()
    trees = lambda estimator: [t.toDebugString.split("\n", 1)[1] for t in estimator.fit(data).trees]
    assert trees(plain) == trees(cached.setCacheNodeIds(True))
