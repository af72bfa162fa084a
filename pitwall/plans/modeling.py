"""Model jobs: preparation, training, evaluation, persistence and the podium
forecast for a coming race.

Training uses the seasons before ``test_year`` and evaluates on ``test_year``.
Model inputs are the 48 feature-table columns that are neither identifiers nor
outcomes; NULL inputs are filled with column medians.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import evaluate as ev
from pitwall.operators import forecast as fc
from pitwall.operators import models as ml
from pitwall.operators import reports as rep
from pitwall.operators.features import add_features, fill_means, unfilled_features
from pitwall.plans.collection import entries as build_entries_table
from pitwall.plans.collection import entries_once
from pitwall.plans.features import before_race
from pitwall.session import materialize, scratch_path
from pitwall.sources.files import read_csv, write_csv
from pitwall.sources.schemas import ENTRY_KEY, FEATURE_COLUMNS, LABEL, MODEL_INPUTS

TEST_YEAR = 2025
# Example circuit and team name patterns for forecasts over the test tables.
DEFAULT_CIRCUIT_PATTERN = "ville"
DEFAULT_TEAM_PATTERN = "motorsport"
# Entry columns whose gaps the median fill is shown on.
MEDIAN_COLUMNS = ["avg_speed", "max_speed", "avg_air_temp", "avg_humidity",
                  "lap_time_std", "lap_time_variance"]
MODEL_NAMES = ("logistic", "forest", "boosted", "network")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return add_features(build_entries_table(spark, root))


def prepared_from(features: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Model matrix with median-filled inputs and a train/test split, written
    once because every learner reads it."""
    matrix = ml.model_matrix(features, keep=[*ENTRY_KEY, "race_date"])
    filled = ml.fill_medians(matrix, MODEL_INPUTS)
    return materialize(ml.temporal_split(filled, test_year), "model-matrix")


def prepared(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """The prepared model matrix of the feeds under ``root``."""
    return prepared_from(_features(spark, root), test_year)


def _train(data: DataFrame) -> DataFrame:
    return data.filter(F.col("split") == "train")


def _test(data: DataFrame) -> DataFrame:
    return data.filter(F.col("split") == "test")


def _scored(model: PipelineModel, data: DataFrame, name: str) -> DataFrame:
    out = ml.score(model, _test(data), keep=[*ENTRY_KEY, LABEL])
    return out.select(F.lit(name).alias("model"), *ENTRY_KEY,
                      F.col(LABEL).alias("label"), "probability", "prediction")


def _metrics_of(model: PipelineModel, data: DataFrame, name: str) -> DataFrame:
    return ev.classification_metrics(_scored(model, data, name))


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 48 model inputs in table order, as doubles, with key and label."""
    return ml.model_matrix(_features(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each feature-table column that has any."""
    return rep.null_profile(_features(spark, root))


def fill_medians(spark: SparkSession, root: str, cols: Sequence[str] = MEDIAN_COLUMNS) -> DataFrame:
    """Entry columns with NULLs replaced by the column median. The entries are written
    once, as finding gaps and medians and filling them each read all rows."""
    entries = materialize(build_entries_table(spark, root).select(*ENTRY_KEY, *cols), "entries-with-gaps")
    return ml.fill_medians(entries, list(cols))


def temporal_split(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Train or test tag of each entry up to the test season."""
    return ml.temporal_split(build_entries_table(spark, root), test_year).select(*ENTRY_KEY, "split")


def standardize(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                cols: Sequence[str] = ("avg_lap_time", "points_scored", "grid_position")) -> DataFrame:
    """Z-scores of a few entry columns by training mean and population
    deviation, for training and test rows."""
    entries = ml.temporal_split(build_entries_table(spark, root), test_year)
    data = entries.select(*ENTRY_KEY, "split", *[F.col(c).cast("double").alias(c) for c in cols])
    scaler = ml.Standardizer.fit(data.filter(F.col("split") == "train"), list(cols))
    return scaler.transform(data).select(*ENTRY_KEY, *cols)


def train_logistic(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Fit logistic regression and report its test-season metrics."""
    data = prepared(spark, root, test_year)
    return _metrics_of(ml.train_logistic(_train(data)), data, "logistic")


def train_forest(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Fit the random forest and report its test-season metrics."""
    data = prepared(spark, root, test_year)
    return _metrics_of(ml.train_forest(_train(data)), data, "forest")


def train_boosted(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Fit gradient-boosted trees and report their test-season metrics."""
    data = prepared(spark, root, test_year)
    return _metrics_of(ml.train_boosted(_train(data)), data, "boosted")


def train_mlp(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Fit the feed-forward network and report its test-season metrics."""
    data = prepared(spark, root, test_year)
    return _metrics_of(ml.train_mlp(_train(data)), data, "network")


def grid_search(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                grid=ml.BOOSTED_GRID) -> DataFrame:
    """Every candidate of the boosted-tree grid with its mean F1 over three folds of
    the training seasons, ranked; the best one is refitted on all of them, and its
    row also has that model's metrics on the test season."""
    data = prepared(spark, root, test_year)
    model, candidates = ml.grid_search(_train(data), grid=grid)
    rows = [(i, int(c["maxDepth"]), float(c["stepSize"]), int(c["maxIter"]), float(c["subsamplingRate"]), float(c["f1"]))
            for i, c in enumerate(candidates, 1)]
    ranked = spark.createDataFrame(rows, "rank int, max_depth int, learning_rate double, rounds int, subsample double, fold_f1 double")
    refitted = _metrics_of(model, data, "boosted").select(F.lit(1).alias("rank"), "accuracy", "precision", "recall", "f1")
    return ranked.join(refitted, "rank", "left")


def score(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Test-season rows scored by the random forest."""
    data = prepared(spark, root, test_year)
    model = ml.train_forest(_train(data))
    return ml.score(model, _test(data), keep=ENTRY_KEY)


def feature_importance(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                       n: int = 10) -> DataFrame:
    """The forest's ``n`` most important inputs."""
    data = prepared(spark, root, test_year)
    return ml.feature_importance(ml.train_forest(_train(data)), n)


LEARNERS = {
    "logistic": ml.train_logistic,
    "forest": ml.train_forest,
    "boosted": ml.train_boosted,
    "network": ml.train_mlp,
}


def fit_all(data: DataFrame, parallelism: int = len(LEARNERS)) -> dict[str, PipelineModel]:
    """The four learners fitted on the training rows of ``data``.

    The fits are independent, so they are submitted from ``parallelism``
    threads and their Spark jobs share the cluster, as MLlib's own
    cross-validation does with its candidates; every learner is seeded, so
    the models do not depend on the interleaving.
    """
    train = _train(data)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = {name: pool.submit(fit, train) for name, fit in LEARNERS.items()}
        return {name: fit.result() for name, fit in fits.items()}


def scaler_model(data: DataFrame) -> PipelineModel:
    """The training-row standardisation alone, as a persistable model."""
    from pyspark.ml import Pipeline
    stage = ml.Standardizer.fit(_train(data), MODEL_INPUTS).as_stage()
    return Pipeline(stages=[stage]).fit(_train(data))


def scored_by_all(models: dict[str, PipelineModel], data: DataFrame) -> DataFrame:
    """Test-season rows scored by each of the four models."""
    scored = None
    for name in MODEL_NAMES:
        s = _scored(models[name], data, name)
        scored = s if scored is None else scored.unionByName(s)
    return scored


def train_and_compare(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                      out: str | None = None) -> DataFrame:
    """Fit all four learners, evaluate them on the test season and flag the
    best by accuracy. The models and the scaler are saved under
    ``out/models`` and the forest's importances under ``out/importances``
    (``out`` defaults to a fresh folder under the checkpoint directory)."""
    out = out or scratch_path(spark, "train-and-compare")
    data = prepared(spark, root, test_year)
    models = fit_all(data)
    ml.persist_models({**models, "scaler": scaler_model(data)}, f"{out}/models")
    ml.feature_importance(models["forest"], None).write.mode("overwrite").parquet(f"{out}/importances")
    metrics = ev.classification_metrics(scored_by_all(models, data))
    return ev.compare_models(metrics).select("model", "accuracy", "precision", "recall", "f1", "is_best")


def model_chart_data(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Metric bars, ROC points, the best model's confusion cells and the 15
    largest importances of the four models, scored on the test season."""
    data = prepared(spark, root, test_year)
    models = fit_all(data)
    scored = materialize(scored_by_all(models, data), "model-scores")
    return ev.chart_data(scored, ml.feature_importance(models["forest"], 15))


def backtest_podiums(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                     out: str | None = None) -> DataFrame:
    """Forecast every race of a past season from what was known before it.

    A forest fitted on earlier seasons sees the features known before each race
    and the grid slot; gaps take the medians of the training seasons. Rows are
    ranked within each race, and the first three are the forecast podium. The
    share of real podium finishers that were forecast is written to
    ``out/hit_rates``, per series and overall (default: a fresh folder under
    the checkpoint directory).
    """
    out = out or scratch_path(spark, "backtest")
    inputs = ["grid_position", *FEATURE_COLUMNS]
    rows = ml.temporal_split(before_race(spark, root), test_year)
    data = materialize(ml.model_matrix(rows, inputs, keep=[*ENTRY_KEY, "split"]), "backtest-inputs")
    medians = ml.column_medians(_train(data), inputs)
    data = ml.fill_medians(data, inputs, medians)
    scored = ml.score(ml.train_forest(_train(data), inputs), _test(data), keep=[*ENTRY_KEY, LABEL])
    order = Window.partitionBy("series_id", "year", "race_name").orderBy(F.desc("podium_probability"), "driver_abbreviation")
    ranked = (scored.withColumnRenamed("probability", "podium_probability")
              .withColumn("forecast_rank", F.row_number().over(order).cast("int")))
    forecasts = materialize(ranked.select(
        "series_id", "year", "race_name", "driver_abbreviation", "podium_probability", "forecast_rank",
        (F.col("forecast_rank") <= 3).alias("forecast_podium"), F.col(LABEL).alias("on_podium")), "backtest")
    fc.hit_rates(forecasts).write.parquet(f"{out}/hit_rates")
    return forecasts


def persist_models(spark: SparkSession, root: str, test_year: int = TEST_YEAR,
                   out: str | None = None) -> DataFrame:
    """Save the four models and the scaler, load the forest back and score
    the test season with the loaded copy."""
    out = out or scratch_path(spark, "models")
    data = prepared(spark, root, test_year)
    ml.persist_models({**fit_all(data), "scaler": scaler_model(data)}, out)
    loaded = ml.load_model(out, "forest")
    return ml.score(loaded, _test(data), keep=ENTRY_KEY)


def latest_snapshot(spark: SparkSession, root: str, year: int = TEST_YEAR) -> DataFrame:
    """Each driver's latest non-NULL value of a few features in a season."""
    columns = ["team_name", "recent_podiums_5", "recent_points_avg_5", "avg_speed"]
    asked = unfilled_features(build_entries_table(spark, root)).select(*ENTRY_KEY, "race_date", *columns)
    return fc.latest_snapshot(fill_means(materialize(asked, "snapshot-features")), year, columns)


def attach_circuit_record(spark: SparkSession, root: str, year: int = TEST_YEAR,
                          pattern: str = DEFAULT_CIRCUIT_PATTERN) -> DataFrame:
    """Each active driver's record at circuits matching ``pattern``."""
    entries = entries_once(spark, root)
    return fc.circuit_record(entries, fc.active_drivers(entries, year), pattern)


def name_contains(spark: SparkSession, root: str, column: str = "circuit_name",
                  pattern: str = DEFAULT_CIRCUIT_PATTERN) -> DataFrame:
    """Entries whose circuit or team matches ``pattern``, ignoring case."""
    if column not in ("circuit_name", "team_name"):
        raise ValueError("column must be circuit_name or team_name")
    from pitwall.functions.columns import matches
    return (build_entries_table(spark, root).filter(matches(column, pattern))
            .select(*ENTRY_KEY, "circuit_name", "team_name"))


def build_scenario(spark: SparkSession, root: str, year: int = TEST_YEAR,
                   pattern: str = DEFAULT_CIRCUIT_PATTERN) -> DataFrame:
    """One model-ready row per active driver for a coming race."""
    entries = entries_once(spark, root)
    return fc.build_scenario(add_features(entries), entries, year, pattern)


def align_features(spark: SparkSession, root: str,
                   names: Sequence[str] = ("grid_position", "points_scored", "absent_input")) -> DataFrame:
    """Entry key, then the named inputs in order (0.0 when absent)."""
    return fc.align_features(build_entries_table(spark, root), names, keep=ENTRY_KEY)


def forecast(entries: DataFrame, model: PipelineModel, year: int, pattern: str,
             n: int | None = None, features: DataFrame | None = None) -> DataFrame:
    """Ranked podium probabilities of every active driver for a coming race
    at the circuit matching ``pattern``.

    The scenario's inputs are aligned to the model's input order, remaining
    NULLs are filled with the scenario batch's own medians, and drivers are
    ranked per championship by probability, then driver code. ``features``
    (default: computed from ``entries``) is the feature table of ``entries``.
    """
    features = features if features is not None else add_features(entries)
    scenario = fc.build_scenario(features, entries, year, pattern)
    assembler = next(s for s in model.stages if hasattr(s, "getInputCols"))
    names = assembler.getInputCols()
    aligned = fc.align_features(scenario, names, keep=["series_id", "driver_abbreviation", "team_name"])
    filled = ml.fill_medians(aligned, names)
    scored = ml.score(model, filled, keep=["series_id", "driver_abbreviation", "team_name"])
    ranked = fc.rank_contenders(scored.withColumnRenamed("probability", "podium_probability"),
                                n=n, prob="podium_probability")
    return ranked.select("series_id", "driver_abbreviation", "team_name", "podium_probability",
                         F.col("prediction").cast("int").alias("podium_prediction"),
                         F.col("rank").alias("contender_rank"))


def forecast_podium(spark: SparkSession, root: str, year: int = TEST_YEAR,
                    pattern: str = DEFAULT_CIRCUIT_PATTERN, model_path: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Forecast the podium of a coming race and write it as a headered CSV.

    ``model_path`` names a forest saved by :func:`train_and_compare`; without
    it a forest is fitted on all entries of the seasons before ``year``, those
    without a team or circuit included. The CSV goes to
    ``out`` (default: a fresh folder under the checkpoint directory) and the
    written file is returned as read back.
    """
    entries = entries_once(spark, root)
    every = materialize(unfilled_features(entries, whole=True), "forecast-features")
    if model_path:
        model = ml.load_model(model_path, "forest")
    else:
        model = ml.train_forest(_train(prepared_from(fill_means(every), year)))
    feats = fill_means(every.filter(F.col("team_name").isNotNull() & F.col("circuit_name").isNotNull()))
    ranked = forecast(entries, model, year, pattern, features=feats)
    out = out or scratch_path(spark, "forecast")
    write_csv(ranked, out)
    return read_csv(spark, out, schema=(
        "series_id bigint, driver_abbreviation string, team_name string, "
        "podium_probability double, podium_prediction int, contender_rank int"))
