"""Model preparation, training, scoring and persistence on Spark MLlib.

Models are ``PipelineModel`` objects whose first stages turn the named input
columns into a feature vector (after standardising them where the learner
needs it), so a saved model scores any table that has those columns. Only
one-row statistics (means, deviations, medians) and fitted parameters reach
the Spark driver; every pass over rows runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice, product

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.logistic import fit_weights
from pitwall.operators.network import descend, mean_losses, pack_rows, unfitted
from pitwall.operators.ordering import exact_medians, running_totals
from pitwall.session import materialize
from pitwall.sources.schemas import LABEL, MODEL_INPUTS

ENTRY_KEY = ["series_id", "year", "race_name", "driver_abbreviation"]
VECTOR = "features_vec"
SEED = 42

# Tree nodes that a task holds while it scores rows (some 100 MB).
NODES_PER_TASK = 500_000

# Search space of the boosted-tree grid search: depth, learning rate,
# number of rounds and row subsampling (36 candidates).
BOOSTED_GRID = {
    "maxDepth": [5, 7, 10],
    "stepSize": [0.05, 0.1, 0.2],
    "maxIter": [100, 200],
    "subsamplingRate": [0.8, 1.0],
}


def model_matrix(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                 label: str = LABEL, keep: Sequence[str] = ENTRY_KEY) -> DataFrame:
    """Key columns, every model input in table order as a double, and the
    label as an integer."""
    return features.select(*keep, *[F.col(c).cast("double").alias(c) for c in inputs],
                           F.col(label).cast("int").alias(label))


def column_medians(df: DataFrame, cols: Sequence[str], exact: bool = True,
                   accuracy: int = 100000) -> dict[str, float]:
    """Median of each column's non-NULL values (0.0 for an all-NULL column).

    ``exact`` interpolates between the two middle values like a textbook
    median, using a distributed count of each column's distinct values (see
    :func:`pitwall.operators.ordering.exact_medians`); only one row per
    column reaches the Spark driver. ``exact=False`` uses
    ``percentile_approx`` at the given accuracy, a single pass.
    """
    if exact:
        found = {r["column"]: r["median"] for r in exact_medians(df, cols).collect()}
        return {c: float(found[c]) if found.get(c) is not None else 0.0 for c in cols}
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in cols}


def fill_medians(df: DataFrame, cols: Sequence[str], medians: Mapping[str, float] | None = None,
                 exact: bool = True) -> DataFrame:
    """Replace NULLs in ``cols`` with each column's median (computed over
    ``df`` unless given). One pass finds the columns that have a NULL; medians
    are computed for those only."""
    if medians is None:
        gaps = df.agg(*[F.max(F.col(c).isNull()).alias(c) for c in cols]).first() if cols else {}
        holed = [c for c in cols if gaps[c]]
        medians = column_medians(df, holed, exact) if holed else {}
    return df.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) if c in medians else F.col(c)
                       for c in df.columns])


def temporal_split(df: DataFrame, test_year: int) -> DataFrame:
    """Tag seasons before ``test_year`` 'train' and ``test_year`` 'test';
    later seasons are left out."""
    return (df.filter(F.col("year") <= test_year)
            .withColumn("split", F.when(F.col("year") < test_year, "train").otherwise("test")))


@dataclass(frozen=True)
class Standardizer:
    """Z-score parameters: training mean and population deviation per column
    (a deviation of 0 divides by 1)."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str]) -> Standardizer:
        row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        means = {c: float(row[f"m_{c}"] or 0.0) for c in cols}
        scales = {}
        for c in cols:
            s = row[f"s_{c}"]
            scales[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[((F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c)
                           if c in self.means else F.col(c) for c in df.columns])

    def as_stage(self) -> SQLTransformer:
        """The same transformation as a persistable pipeline stage."""
        exprs = ", ".join(f"(`{c}` - ({self.means[c]!r})) / ({self.scales[c]!r}) AS `{c}`"
                          for c in self.means)
        keep = "* EXCEPT (" + ", ".join(f"`{c}`" for c in self.means) + ")"
        return SQLTransformer(statement=f"SELECT {keep}, {exprs} FROM __THIS__")


def _assembler(inputs: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=VECTOR, handleInvalid="keep")


def train_logistic(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                   label: str = LABEL, max_iter: int = 1000, c: float = 1.0) -> PipelineModel:
    """L2 logistic regression on standardised inputs: the least sum of per-sample
    losses plus ``||w||^2 / (2c)``, found in up to ``max_iter`` Newton steps."""
    classes = train.agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")).first()
    if not classes["ones"] + classes["zeros"]:
        raise ValueError("there are no rows to learn from")
    scaler = Standardizer.fit(train, inputs)
    with np.errstate(divide="ignore"):
        weights = np.append(np.zeros(len(inputs)), np.log(classes["ones"]) - np.log(classes["zeros"]))
    if np.isfinite(weights[-1]):  # with one class alone, the intercept says it all
        blocks = pack_rows(scaler.transform(train), inputs, label, F.lit(False))
        try:
            weights = fit_weights(blocks, weights, 1.0 / c, max_iter)
        finally:
            blocks.unpersist()
    java = SparkContext._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        LogisticRegression().uid, _py2java(train.sparkSession.sparkContext, Vectors.dense(weights[:-1])), float(weights[-1]))
    return PipelineModel(stages=[scaler.as_stage(), _assembler(inputs), LogisticRegressionModel(java).setFeaturesCol(VECTOR)])


def train_forest(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL,
                 num_trees: int = 200, max_depth: int = 15, min_leaf: int = 5,
                 seed: int = SEED) -> PipelineModel:
    """Random forest on unscaled inputs: 200 trees, depth 15, at least five
    rows per leaf, square-root feature sampling.

    Each row's current tree node is cached between levels (and checkpointed
    every ten levels when a checkpoint folder is set), so deep trees do not
    re-walk every tree from the root on each pass. Every task holds split
    statistics of its own and merges them with those of others, so their budget
    stays at 256 MB: with many rows there are always enough nodes to fill it."""
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                featureSubsetStrategy="sqrt", seed=seed,
                                cacheNodeIds=True, maxMemoryInMB=256)
    return Pipeline(stages=[_assembler(inputs), rf]).fit(train)


def boosted_estimator(label: str = LABEL, seed: int = SEED, **params) -> GBTClassifier:
    """Boosted trees on log loss. One tree grows at a time, so finding a row's node from the root
    costs less than caching it between levels, which a forest does."""
    defaults = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3}
    return GBTClassifier(featuresCol=VECTOR, labelCol=label, lossType="logistic", seed=seed,
                         **{**defaults, **params})


def train_boosted(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL,
                  seed: int = SEED, **params) -> PipelineModel:
    """Gradient-boosted trees on log loss (100 rounds of depth 6 at rate 0.3
    unless overridden)."""
    return Pipeline(stages=[_assembler(inputs), boosted_estimator(label, seed, **params)]).fit(train)


def stratified_folds(df: DataFrame, folds: int = 3, label: str = LABEL,
                     key: Sequence[str] = ENTRY_KEY, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..folds-1 so that each class is spread evenly over the
    folds: rows of a class are numbered in a seeded hash order and dealt out
    in turn. The numbering uses range buckets, not one task per class."""
    h = F.xxhash64(F.lit(seed), *key)
    numbered = running_totals(df.withColumn("_h", h).withColumn("_one", F.lit(1).cast("bigint")),
                              [F.col("_h"), *[F.col(k) for k in key]], ["_one"], group=[label],
                              prefix="_n")
    return numbered.withColumn("fold", (F.col("_n_one") % folds).cast("int")).drop("_h", "_one", "_n_one")


def leading_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The ensemble as it stood after ``rounds`` rounds of boosting. Every round draws its rows and
    columns by its own seed, so this equals a fit that stops there."""
    java, jvm = model._java_obj, SparkContext._jvm
    shorter = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java.uid(), java.trees()[:rounds], java.treeWeights()[:rounds]))
    return shorter.setFeaturesCol(model.getFeaturesCol())


def positive_f1(predicted: DataFrame, label: str = LABEL) -> float:
    """F1 of class 1, and 0 where it is neither present nor predicted."""
    hit, said, real = ((F.col(label) == 1) & (F.col("prediction") == 1), F.col("prediction") == 1, F.col(label) == 1)
    row = predicted.agg(F.count_if(hit).alias("hit"), (F.count_if(said) + F.count_if(real)).alias("all")).first()
    return 2 * row["hit"] / row["all"] if row["all"] else 0.0


def grid_search(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL,
                grid: Mapping[str, Sequence] = BOOSTED_GRID, folds: int = 3,
                parallelism: int = 8, seed: int = SEED) -> tuple[PipelineModel, list[dict]]:
    """Choose boosted-tree parameters by mean positive-class F1 over stratified
    folds, then refit on all training rows. Returns the refitted model and every
    candidate with its ``f1``, best first (ties keep the order of ``grid``).

    Candidates that differ only in the number of rounds (``maxIter``) share one fit
    per fold: the longest is fitted and judged after each of the numbers asked for.
    Independent fits are submitted from ``parallelism`` threads.
    """
    data = _assembler(inputs).transform(stratified_folds(train, folds, label, seed=seed))
    data = materialize(data.select(VECTOR, label, "fold"), "grid-search")
    rounds = sorted(grid["maxIter"])
    names = [n for n in grid if n != "maxIter"]
    settings = [dict(zip(names, values, strict=True)) for values in product(*(grid[n] for n in names))]

    def judge(job: tuple[dict, int]) -> list[float]:
        setting, fold = job
        longest = boosted_estimator(label, seed, maxIter=rounds[-1], **setting).fit(data.filter(F.col("fold") != fold))
        held_out = data.filter(F.col("fold") == fold)
        return [positive_f1(leading_rounds(longest, n).transform(held_out), label) for n in rounds]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(judge, [(s, fold) for s in settings for fold in range(folds)]))
    candidates = []
    for i, setting in enumerate(settings):
        own = scores[i * folds:(i + 1) * folds]
        candidates += [{**setting, "maxIter": n, "f1": sum(f[j] for f in own) / folds} for j, n in enumerate(rounds)]
    candidates.sort(key=lambda c: -c["f1"])
    chosen = {k: v for k, v in candidates[0].items() if k != "f1"}
    return train_boosted(train, inputs, label, seed, **chosen), candidates


def best_before_patience_ends(attempts: Iterable[tuple[object, float]], patience: int) -> object:
    """The attempt with the lowest loss, taking no more attempts once ``patience`` of them in
    a row have brought no gain."""
    best, least, idle = None, float("inf"), 0
    for attempt, loss in attempts:
        if loss < least:
            best, least, idle = attempt, loss, 0
        else:
            idle += 1
            if best is None:
                best = attempt
        if idle >= patience:
            break
    return best


def train_mlp(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL,
              hidden: Sequence[int] = (128, 64, 32), holdout: float = 0.15, max_iter: int = 100,
              every: int = 5, patience: int = 10, seed: int = SEED) -> PipelineModel:
    """Feed-forward network with the given hidden layers on standardised
    inputs, stopped early on a holdout.

    The latest ``holdout`` share of training rows (by race date) is held
    out; undated rows are trained on. The network trains on the rest, continuing from its
    own weights, and is judged on the holdout every ``every`` iterations. After ``patience``
    judgements without a lower log loss, or ``max_iter`` iterations, the weights with the
    lowest one are kept. Without holdout rows the network trains on all rows for
    ``max_iter`` iterations.
    """
    when = F.unix_seconds(F.col("race_date").cast("timestamp"))
    cutoff = train.agg(F.percentile_approx(when, 1 - holdout, 10000)).first()[0]
    fit_part = train.filter(when.isNull() | (when <= cutoff))
    hold_part = train.filter(when > cutoff)
    judged = bool(hold_part.limit(1).count() and fit_part.limit(1).count())
    scaler = Standardizer.fit(fit_part if judged else train, inputs)
    layers = [len(inputs), *hidden, 2]
    blocks = pack_rows(scaler.transform(train), inputs, label, when > cutoff if judged else F.lit(False))
    network = partial(unfitted, train.sparkSession, layers, VECTOR, label)

    def attempts() -> Iterator[tuple[np.ndarray, float]]:
        steps = descend(lambda weights: mean_losses(blocks, weights, layers), network(seed=seed).weights.toArray())
        for n, (weights, (_, _, loss)) in enumerate(islice(steps, max_iter + 1)):
            if n % every == 0:
                yield weights, loss
        if n % every:
            yield weights, loss

    try:
        if judged:
            best = best_before_patience_ends(attempts(), patience)
        else:
            *_, (best, _) = attempts()
    finally:
        blocks.unpersist()
    return PipelineModel(stages=[scaler.as_stage(), _assembler(inputs), network(initialWeights=Vectors.dense(best))])


def with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability_1", vector_to_array(F.col("probability"))[1])


def forest_slices(forest: RandomForestClassificationModel, nodes: int) -> list[RandomForestClassificationModel]:
    """The trees of ``forest`` in order, as forests of up to ``nodes`` tree nodes or one tree."""
    java, jvm = forest._java_obj, SparkContext._jvm
    trees, starts, held = java.trees(), [0], 0
    for i, size in enumerate(tree.numNodes() for tree in trees):
        if held and held + size > nodes:
            starts.append(i)
            held = 0
        held += size
    return [RandomForestClassificationModel(jvm.org.apache.spark.ml.classification.RandomForestClassificationModel(
        java.uid(), trees[a:b], java.numFeatures(), java.numClasses())).setFeaturesCol(forest.getFeaturesCol())
        for a, b in zip(starts, [*starts[1:], len(trees)])]


def large_forest_probability(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``probability_1`` by a forest too large for one task: some of its trees vote at a time."""
    forest = model.stages[-1]
    rows = PipelineModel(stages=model.stages[:-1]).transform(df).select(*keep, VECTOR, F.lit(0.0).alias("_votes"))
    for part in forest_slices(forest, NODES_PER_TASK):
        votes = F.col("_votes") + F.col("probability_1") * len(part.treeWeights)
        rows = materialize(with_probability(part.transform(rows)).select(*keep, VECTOR, votes.alias("_votes")), "forest-votes")
    return rows.select(*keep, (F.col("_votes") / len(forest.treeWeights)).alias("probability_1"))


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5,
          keep: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` with the positive-class ``probability`` and a 0/1
    ``prediction`` (1 when the probability is strictly above ``threshold``)."""
    keep = list(keep) if keep is not None else list(df.columns)
    last = model.stages[-1]
    if isinstance(last, RandomForestClassificationModel) and last.totalNumNodes > NODES_PER_TASK:
        out = large_forest_probability(model, df, keep)
    else:
        out = with_probability(model.transform(df))
    return out.select(*keep, F.col("probability_1").alias("probability"),
                      (F.col("probability_1") > threshold).cast("int").alias("prediction"))


def feature_importance(model: PipelineModel, n: int | None = 10) -> DataFrame:
    """Importances of the forest's inputs by name, largest first, ranked
    1..n (all when ``n`` is None). There is one row per input, so this small
    table is built from the fitted model's parameters."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = assembler.getInputCols()
    values = model.stages[-1].featureImportances.toArray().tolist()
    session = SparkSession.getActiveSession()
    df = session.createDataFrame([(nm, float(v)) for nm, v in zip(names, values, strict=True)],
                                 "feature string, importance double")
    order = Window.partitionBy().orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = df.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked if n is None else ranked.filter(F.col("rank") <= n)


def persist_models(models: Mapping[str, PipelineModel], path: str) -> None:
    """Save each model under ``path/<name>``, replacing earlier saves."""
    for name, model in models.items():
        model.write().overwrite().save(f"{path.rstrip('/')}/{name}")


def load_model(path: str, name: str) -> PipelineModel:
    """Load a model saved by :func:`persist_models`."""
    return PipelineModel.load(f"{path.rstrip('/')}/{name}")
