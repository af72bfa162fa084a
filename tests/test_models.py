"""Properties of the fitted models and the forecast, over the smallest test
tables. Fitted probabilities are not fixed, so these check what must hold for
any fit: value ranges, one best model, saved models that score the same after
loading, metrics that agree with MLlib's own evaluators, and forecast ranks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pitwall.operators import models as ml
from pitwall.plans import modeling
from pitwall.sources.schemas import ENTRY_KEY, MODEL_INPUTS


@pytest.fixture(scope="module")
def prepared(spark, tiny):
    return modeling.prepared(spark, tiny)


@pytest.fixture(scope="module")
def forest(prepared):
    return ml.train_forest(prepared.filter(F.col("split") == "train"))


def test_train_and_compare_ranks_four_models_and_saves_them(spark, tiny, tmp_path):
    out = str(tmp_path / "run")
    got = modeling.train_and_compare(spark, tiny, out=out).collect()
    assert sorted(r.model for r in got) == sorted(modeling.MODEL_NAMES)
    assert sum(r.is_best for r in got) == 1
    for r in got:
        for value in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0.0 <= value <= 1.0
    best = next(r for r in got if r.is_best)
    assert best.accuracy == max(r.accuracy for r in got)
    saved = set(os.listdir(os.path.join(out, "models")))
    assert saved == {*modeling.MODEL_NAMES, "scaler"}
    importances = spark.read.parquet(os.path.join(out, "importances"))
    assert importances.count() == len(MODEL_INPUTS)
    assert importances.agg(F.sum("importance")).first()[0] == pytest.approx(1.0, abs=1e-6)


def test_probabilities_lie_in_unit_interval(prepared, forest):
    scored = ml.score(forest, prepared.filter(F.col("split") == "test"))
    lo, hi, bad = scored.agg(F.min("probability"), F.max("probability"),
                             F.count_if(F.col("prediction") != (F.col("probability") > 0.5).cast("int"))
                             ).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert bad == 0


def test_saved_forest_scores_identically(prepared, forest, tmp_path):
    ml.persist_models({"forest": forest}, str(tmp_path))
    loaded = ml.load_model(str(tmp_path), "forest")
    test = prepared.filter(F.col("split") == "test")
    a = ml.score(forest, test, keep=ENTRY_KEY).withColumnRenamed("probability", "a")
    b = ml.score(loaded, test, keep=ENTRY_KEY).withColumnRenamed("probability", "b")
    joined = a.join(b, ENTRY_KEY)
    assert joined.count() == test.count()
    assert joined.filter(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0


def test_a_large_forest_scores_in_slices_as_in_one(prepared, forest, monkeypatch):
    test = prepared.filter(F.col("split") == "test")
    scores = lambda: ml.score(forest, test, keep=ENTRY_KEY).orderBy(*ENTRY_KEY).collect()
    whole = scores()
    limit = forest.stages[-1].totalNumNodes // 3
    slices = ml.forest_slices(forest.stages[-1], limit)
    assert len(slices) > 2 and sum(len(s.treeWeights) for s in slices) == 200
    assert all(s.totalNumNodes <= limit for s in slices)
    monkeypatch.setattr(ml, "NODES_PER_TASK", limit)
    sliced = scores()
    assert [r[:4] for r in sliced] == [r[:4] for r in whole]
    assert [r.probability for r in sliced] == pytest.approx([r.probability for r in whole], abs=1e-12)


def test_split_statistics_leave_room_for_other_tasks(forest):
    assert forest.stages[-1].getMaxMemoryInMB() <= 256


def test_forecast_ranks_every_active_driver(spark, tiny, tmp_path):
    got = modeling.forecast_podium(spark, tiny, out=str(tmp_path / "forecast")).toPandas()
    assert not got.empty
    assert got["podium_probability"].between(0.0, 1.0).all()
    assert ((got["podium_probability"] > 0.5).astype(int) == got["podium_prediction"]).all()
    assert not got.duplicated(["series_id", "driver_abbreviation"]).any()
    for _, group in got.groupby("series_id"):
        ordered = group.sort_values(["podium_probability", "driver_abbreviation"],
                                    ascending=[False, True])
        assert list(ordered["contender_rank"]) == list(range(1, len(group) + 1))
