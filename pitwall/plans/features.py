"""Feature jobs: the entries table extended with rolling form, standings,
circuit history, grid, strategy and encoding features.

Each single-feature job returns the entry key with that feature's columns, so
a feature can be inspected or recomputed on its own; :func:`build_features`
returns the full 59-column table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import slope_over
from pitwall.operators import features as feat
from pitwall.operators.before_race import features_before_race
from pitwall.plans.collection import entries as build_entries_table
from pitwall.session import materialize
from pitwall.sources import tables
from pitwall.sources.schemas import ENTRY_KEY, FEATURE_COLUMNS

KEY = ["series_id", "year", "race_name", "driver_abbreviation"]


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return build_entries_table(spark, root)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Entries plus 29 engineered features (59 columns besides the series)."""
    return feat.add_features(_entries(spark, root))


def before_race(spark: SparkSession, root: str) -> DataFrame:
    """Entries plus the 29 features as they were known before each race."""
    return features_before_race(_entries(spark, root), tables.read_schedule(spark, root))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """The 29 features as they were known before each race, for models that
    must not see the result they are to predict."""
    return before_race(spark, root).select(*KEY, *FEATURE_COLUMNS)


def recent_podiums(spark: SparkSession, root: str) -> DataFrame:
    """Podiums in each driver's last five and last three entries."""
    return feat.recent_podiums(_entries(spark, root)).select(
        *KEY, "recent_podiums_5", "recent_podiums_3")


def recent_points(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean points over the last five and three entries."""
    return feat.recent_points(_entries(spark, root)).select(
        *KEY, "recent_points_avg_5", "recent_points_avg_3")


def recent_finish(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean finish over the last five and three entries."""
    return feat.recent_finish(_entries(spark, root)).select(
        *KEY, "recent_finish_avg_5", "recent_finish_avg_3")


def hot_streak(spark: SparkSession, root: str) -> DataFrame:
    """At least two podiums in the last three entries."""
    return feat.hot_streak(_entries(spark, root)).select(*KEY, "is_hot_streak")


def performance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope of points against entry index over the last five entries."""
    return feat.performance_trend(_entries(spark, root)).select(*KEY, "performance_trend")


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Team podiums, mean finish and points over the team's last five rows."""
    df = _entries(spark, root).filter(F.col("team_name").isNotNull())
    return feat.team_form(df).select(
        *KEY, "team_recent_podiums_5", "team_avg_finish_5", "team_points_last_5")


def season_progress(spark: SparkSession, root: str) -> DataFrame:
    """Position of each race within its season as a fraction."""
    return feat.season_progress(_entries(spark, root)).select(*KEY, "season_progress")


def season_points(spark: SparkSession, root: str) -> DataFrame:
    """Running championship points per driver, reset each season."""
    return feat.season_points(_entries(spark, root)).select(*KEY, "season_points_cumulative")


def championship_position(spark: SparkSession, root: str) -> DataFrame:
    """Standing by running points among the drivers of each race."""
    df = feat.championship_position(feat.season_points(_entries(spark, root)))
    return df.select(*KEY, "championship_position")


def points_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Running points of the race's leader minus the driver's own."""
    df = feat.points_gap_to_leader(feat.season_points(_entries(spark, root)))
    return df.select(*KEY, "points_gap_to_leader")


def circuit_history(spark: SparkSession, root: str) -> DataFrame:
    """Podiums, mean finish and visits at the same circuit before this one."""
    df = _entries(spark, root).filter(F.col("circuit_name").isNotNull())
    return feat.circuit_history(df).select(
        *KEY, "circuit_historical_podiums", "circuit_historical_avg_finish", "circuit_experience")


def circuit_experience(spark: SparkSession, root: str) -> DataFrame:
    """Number of the driver's earlier visits to the same circuit. Undated visits
    come last, by season and race."""
    df = _entries(spark, root).filter(F.col("circuit_name").isNotNull())
    return circuit_visits(df).select(*KEY, "circuit_experience")


def circuit_visits(entries: DataFrame) -> DataFrame:
    """``entries`` with the circuit history, undated visits ordered by season before race name."""
    season = F.when(F.col("race_date").isNull(), F.col("year"))
    ordered = feat.circuit_history(entries.withColumn("race_name", F.struct(season, "race_name")))
    return ordered.withColumn("race_name", F.col("race_name.race_name"))


def recent_grid(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean grid slot over the last five entries."""
    return feat.recent_grid(_entries(spark, root)).select(*KEY, "recent_grid_avg_5")


def qualifying_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope of grid slot against entry index over the last five entries."""
    return feat.qualifying_trend(_entries(spark, root)).select(*KEY, "qualifying_trend")


def grid_flags(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten, top-five and front-row start flags."""
    return feat.grid_flags(_entries(spark, root)).select(
        *KEY, "starts_top10", "starts_top5", "starts_front_row")


def tire_strategy_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted share of timed laps on slick compounds."""
    return feat.strategy_scores(_entries(spark, root)).select(*KEY, "tire_strategy_score")


def pit_stop_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """1 / (pit stops + 1)."""
    return feat.strategy_scores(_entries(spark, root)).select(*KEY, "pit_stop_efficiency")


def consistency_score(spark: SparkSession, root: str) -> DataFrame:
    """1 / (lap-time coefficient of variation + 0.001)."""
    return feat.strategy_scores(_entries(spark, root)).select(*KEY, "consistency_score")


def podium_rate_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Historical podium rate of each entry's driver and team."""
    return feat.podium_rate_encoding(_entries(spark, root)).select(
        *KEY, "driver_historical_podium_rate", "team_historical_podium_rate")


def circuit_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Spread of finishing positions at each entry's circuit."""
    return feat.circuit_difficulty(_entries(spark, root)).select(*KEY, "circuit_difficulty")


def fill_constants(spark: SparkSession, root: str) -> DataFrame:
    """Trends and circuit history with their gaps filled by fixed values; other
    columns keep theirs. A trend has a gap where the driver's last five entries
    are fewer than two or hold a NULL, the history without an earlier visit."""
    # undated entries come last in a driver's order, by season and race
    df = _entries(spark, root).withColumn("race_name", F.struct("year", "race_name"))
    df = df.withColumns(feat.entry_index_columns())
    last_five = feat.trailing(feat.driver_window(), 5)
    df = df.withColumns({
        "performance_trend": slope_over("points_scored", "_entry_index", last_five, None),
        "qualifying_trend": slope_over(F.col("grid_position").cast("double"), "_entry_index", last_five, None),
        **feat.circuit_history_columns(),
    })
    visited = F.col("circuit_name").isNotNull() & (F.col("circuit_experience") > 0)
    history = ["circuit_historical_podiums", "circuit_historical_avg_finish"]
    df = df.withColumns({c: F.when(visited, F.col(c)) for c in history})
    df = df.withColumn("race_name", F.col("race_name.race_name"))
    return feat.fill_constants(df).select(*KEY, "performance_trend", "qualifying_trend", *history, "avg_speed")


def fill_feature_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trends, circuit history, circuit difficulty and speeds with their
    gaps filled by constants or column means."""
    df = _entries(spark, root)
    df = feat.performance_trend(df)
    df = feat.qualifying_trend(df)
    df = feat.circuit_history(df)
    df = feat.circuit_difficulty(df)
    cols = ["performance_trend", "qualifying_trend", "circuit_historical_podiums",
            "circuit_historical_avg_finish", "circuit_difficulty", "avg_speed", "max_speed"]
    df = materialize(feat.fill_constants(df.select(*ENTRY_KEY, *cols)), "feature-gaps")
    return feat.fill_means(df).select(*KEY, *cols)
