"""Logistic regression reaches the optimum of MLlib's fit, in a few passes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from pitwall.operators import models

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """``b`` nearly repeats ``a``, and ``c`` never changes."""
    r = np.random.default_rng(5)
    a = r.normal(size=900)
    b = a + r.normal(size=900) / 100
    y = a + 30 * (b - a) + r.logistic(size=900) > 1
    return spark.createDataFrame([(float(p), float(q), 4.0, int(k)) for p, q, k in zip(a, b, y)],
                                 "a double, b double, c double, y int").repartition(3).persist()


def test_weights_are_those_of_mllib(rows):
    model = models.train_logistic(rows, INPUTS, "y", c=2.0)
    prepared = models.PipelineModel(stages=model.stages[:-1]).transform(rows)
    same = LogisticRegression(featuresCol=models.VECTOR, labelCol="y", maxIter=1000, tol=1e-12, regParam=1 / 1800, standardization=False).fit(prepared)
    assert model.stages[-1].coefficients.toArray() == pytest.approx(same.coefficients.toArray(), abs=1e-4)
    assert model.stages[-1].intercept == pytest.approx(same.intercept, abs=1e-4)


def test_a_fit_takes_few_passes(spark, tiny):
    from pitwall.plans import modeling
    train = modeling.prepared(spark, tiny).filter("split = 'train'")
    spark.sparkContext.setJobGroup("few-passes", "")
    models.train_logistic(train)
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")) < 40


def test_one_class_alone_is_certain(rows):
    for label, chance in ((0, 0.0), (1, 1.0)):
        model = models.train_logistic(rows.withColumn("y", F.lit(label)), INPUTS, "y")
        assert {r.probability for r in models.score(model, rows).collect()} == {chance}
