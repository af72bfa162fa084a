"""Analysis jobs: races lap by lap, tyres, and the strength of drivers and teams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import laps as lap
from pitwall.operators import strength
from pitwall.operators.collect import assemble_entries
from pitwall.plans.collection import entries as build_entries_table
from pitwall.plans.collection import entries_once
from pitwall.session import materialize, scratch_path
from pitwall.sources import tables


def weather_at_lap(spark: SparkSession, root: str) -> DataFrame:
    """The latest weather sample before each lap."""
    return lap.weather_at_lap(tables.read_table(spark, root, "laps"), tables.read_table(spark, root, "weather_samples"))


def gaps_by_lap(spark: SparkSession, root: str) -> DataFrame:
    """The lap chart of every race: position, gaps and overtakes."""
    return lap.gaps_by_lap(tables.read_schedule(spark, root), tables.read_table(spark, root, "laps"))


def stint_survival(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a stint on each compound outlasts a number of laps."""
    return lap.stint_survival(tables.read_schedule(spark, root), tables.read_table(spark, root, "laps"))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Seconds that each compound loses per lap of tyre life."""
    return lap.tyre_degradation(tables.read_schedule(spark, root), tables.read_table(spark, root, "laps"))


def pace_changes(spark: SparkSession, root: str, penalty: float = 25.0) -> DataFrame:
    """Phases of steady pace of each driver in each race."""
    return lap.pace_changes(tables.read_table(spark, root, "laps"), penalty)


def driver_ratings(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Strength of all drivers of a championship from their finishing orders."""
    return strength.driver_ratings(build_entries_table(spark, root), as_of)


def driver_team_effects(spark: SparkSession, root: str) -> DataFrame:
    """What drivers and teams each contribute to finishing positions."""
    return strength.driver_team_effects(build_entries_table(spark, root))


def race_strategies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tyre strategy, stops and places gained of every entry. A summary per race and strategy is
    written to ``out`` (default: a fresh folder under the checkpoint directory)."""
    feeds = tables.read_feeds(spark, root)
    entries = assemble_entries(feeds.events, feeds.results, feeds.laps, feeds.weather)
    strategies = materialize(lap.race_strategies(entries, feeds.events, feeds.laps), "strategies")
    lap.strategy_summary(strategies).write.mode("overwrite").parquet(out or scratch_path(spark, "strategy-summary"))
    return strategies.drop("finish_position")


def teammate_duels(spark: SparkSession, root: str) -> DataFrame:
    """Team-mates compared season by season."""
    return strength.teammate_duels(build_entries_table(spark, root))


def title_odds(spark: SparkSession, root: str, year: int = 2025, as_of: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Chance of every driver to win the championship, seen from the middle of a season."""
    return strength.title_odds(entries_once(spark, root), tables.read_schedule(spark, root), year, as_of)
