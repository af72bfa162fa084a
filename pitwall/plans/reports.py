"""Report and audit jobs over the entries table and the calendar.

Season-scoped reports take ``year`` (default: the latest collected season,
2025); the race podium report takes a race key and otherwise reports the most
recent race of the lowest-numbered championship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import features as feat
from pitwall.operators import reports as rep
from pitwall.plans.collection import entries as build_entries_table
from pitwall.plans.collection import entries_once
from pitwall.sources import tables

DEFAULT_YEAR = 2025


def _entries(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return build_entries_table(spark, root, years=None if year is None else [year])


def season_slice(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Entries of one season."""
    return rep.season_slice(_entries(spark, root, year), year).select(
        "series_id", "year", "race_name", "driver_abbreviation", "finish_position")


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Races, entries and podiums per championship and season."""
    return rep.season_summary(_entries(spark, root))


def completeness(spark: SparkSession, root: str, years=range(2021, 2026),
                 field_size: int = rep.FIELD_SIZE) -> DataFrame:
    """Collected share of the expected entries per championship and season."""
    return rep.completeness(entries_once(spark, root), years, field_size)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the entries table."""
    return rep.dataset_profile(_entries(spark, root))


def race_calendar(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Races of a season with dates, entry counts and numbers."""
    return rep.race_calendar(_entries(spark, root, year), year).select(
        "series_id", "year", "race_name", "race_date", "entries", "race_number")


def wins_by_driver(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                   n: int | None = None) -> DataFrame:
    """Wins per driver in a season, most first."""
    return rep.wins_by_driver(_entries(spark, root, year), year, n)


def race_winners(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Numbered calendar of a season with each race's winner or N/A."""
    return rep.race_winners(entries_once(spark, root, [year]), year)


def recent_races(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, n: int = 5) -> DataFrame:
    """The ``n`` latest races of a season per championship with winners."""
    return rep.recent_races(entries_once(spark, root, [year]), year, n)


def race_podium(spark: SparkSession, root: str, race: tuple[int, int, str] | None = None) -> DataFrame:
    """The podium of one race (series_id, year, race_name)."""
    entries = entries_once(spark, root)
    if race is None:
        key = rep.latest_race(entries)
    else:
        key = spark.createDataFrame([race], "series_id bigint, year int, race_name string")
    return rep.race_podium(entries, key)


def canonical_order(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Entries numbered in (series, year, date, race, driver) order."""
    return rep.canonical_order(_entries(spark, root), n)


def schedule_progress(spark: SparkSession, root: str, as_of="2025-10-20", n: int = 3) -> DataFrame:
    """Events, events held by ``as_of`` and the last held, per season."""
    return rep.schedule_progress(tables.read_schedule(spark, root), as_of, n)


def active_drivers(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Drivers with any entry in a season."""
    return rep.active_drivers(_entries(spark, root, year), year)


def race_presence(spark: SparkSession, root: str) -> DataFrame:
    """Found or missing flag for each required race."""
    return rep.race_presence(_entries(spark, root), tables.read_table(spark, root, "required_races"))


def select_races(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the required races only."""
    wanted = tables.read_table(spark, root, "required_races")
    return rep.select_races(_entries(spark, root), wanted).select(
        "series_id", "year", "race_name", "driver_abbreviation", "finish_position")


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per race collection status with season and overall totals."""
    feeds = tables.read_feeds(spark, root)
    return rep.ingest_report(feeds.events, feeds.results, entries_once(spark, root))


def form_leaderboard(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, n: int = 10) -> DataFrame:
    """Who is in form this season: season podiums, latest five-race form and
    career podium rate, top ``n`` per championship."""
    entries = feat.recent_points(feat.recent_podiums(entries_once(spark, root)))
    return rep.form_leaderboard(entries, year, n)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Podium and non-podium counts and shares."""
    return rep.class_balance(_entries(spark, root))
