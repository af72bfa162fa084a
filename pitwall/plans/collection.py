"""Collection jobs: read the landed feeds under a folder and build the entries
table or one of its intermediate reductions.

Each job takes the session and the folder holding the feeds, so the same code
runs over one championship or many.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import collect, maintain
from pitwall.session import materialize, scratch_path
from pitwall.sources import tables
from pitwall.sources.files import read_entries, write_entries
from pitwall.sources.schemas import ENTRIES

# Default cut-off for the completed-events listing.
DEFAULT_AS_OF = "2025-10-20 00:00:00"


def entries(spark: SparkSession, root: str, as_of=None, layout: str = "full",
            years: Iterable[int] | None = None) -> DataFrame:
    """The entries table built from the feeds under ``root``, of all seasons or
    of ``years``, which then filter every scan."""
    feeds = tables.read_feeds(spark, root, years)
    return collect.assemble_entries(feeds.events, feeds.results, feeds.laps, feeds.weather,
                                    as_of=as_of, layout=layout)


def entries_once(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """The entries table written once under the checkpoint folder, for jobs
    that read it more than once: the laps are then reduced a single time."""
    return materialize(entries(spark, root, years=years), "entries")


def build_entries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per driver per race with lap, result and weather statistics.

    Events that are tests or later than ``as_of`` are skipped; a driver needs a
    classified result row and at least one timed lap to get a row.
    """
    return entries(spark, root, as_of=as_of)


def build_entries_basic(spark: SparkSession, root: str) -> DataFrame:
    """The narrower 22-column entries layout, keeping NULL grid and finish."""
    return entries(spark, root, layout="basic")


def store_entries(spark: SparkSession, root: str, path: str | None = None, as_of=None) -> DataFrame:
    """Build the entries table and write it partitioned by series and season,
    by default to a fresh folder under the checkpoint folder; returns the
    stored table read back."""
    path = path or scratch_path(spark, "entries-table")
    write_entries(build_entries(spark, root, as_of=as_of), path)
    return read_entries(spark, path)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Two collections in one table: the narrow layout up to 2024 and the full
    layout from 2024 on; columns that the narrow one lacks are NULL there."""
    narrow = entries(spark, root, layout="basic", years=range(2021, 2025))
    full = entries(spark, root, years=(2024, 2025))
    return maintain.union_batches(narrow, full).select(*ENTRIES.fieldNames())


def read_sessions(spark: SparkSession, root: str, years: Iterable[int] | None = None,
                  races: Iterable[str] | None = None) -> DataFrame:
    """Laps of the chosen seasons and races as stored (results and weather
    are read the same way by :func:`pitwall.sources.tables.read_sessions`)."""
    laps = tables.read_sessions(spark, root, years, races).laps
    return laps.select("event_id", "series_id", "year", "race_name", "driver", "lap_number",
                       "lap_time_ms", "compound", "pit_in_ms", "speed_i1")


def read_schedule(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """The event calendar of the chosen seasons."""
    return tables.read_schedule(spark, root, years).select(
        "event_id", "series_id", "year", "event_name", "event_format", "event_date",
        "session_date", "location", "country")


def completed_races(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Non-test events dated on or before ``as_of``, plus undated ones."""
    events = tables.read_schedule(spark, root)
    return collect.completed_races(events, as_of).select(
        "event_id", "series_id", "year", "event_name", "event_date")


def valid_laps(spark: SparkSession, root: str) -> DataFrame:
    """Every stored lap that has a time, copies included, in seconds."""
    laps = tables.read_table(spark, root, "laps")
    return collect.valid_laps(laps).select("event_id", "driver", "lap_number", "lap_seconds",
                                           "compound")


def latest_result_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered result row of each car in each race."""
    results = tables.read_table(spark, root, "race_results")
    return collect.latest_result_deliveries(results).select(
        "event_id", "driver_number", "abbreviation", "team_name", "position", "points",
        "batch_id", "delivered_at")


def _clean(spark: SparkSession, root: str, sentinel=collect.SENTINEL) -> DataFrame:
    results = tables.read_table(spark, root, "race_results")
    return collect.clean_results(collect.latest_result_deliveries(results), sentinel)


def clean_results(spark: SparkSession, root: str, sentinel=collect.SENTINEL) -> DataFrame:
    """Latest results with driver codes, entries column names and sentinels."""
    return _clean(spark, root, sentinel)


def podium_label(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Cleaned results marked 1 for a finish within ``top``."""
    return collect.podium_label(_clean(spark, root), top).select(
        "event_id", "driver_abbreviation", "finish_position", "on_podium")


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return collect.lap_summary(tables.read_table(spark, root, "laps"))


def lap_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: lap-time statistics over timed laps."""
    return _summary(spark, root).select(
        "event_id", "driver", "avg_lap_time", "fastest_lap_time", "slowest_lap_time",
        "lap_time_std", "lap_time_variance", "lap_time_range", "total_laps_completed")


def compound_lap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: timed laps on each known compound."""
    return _summary(spark, root).select(
        "event_id", "driver", *collect.KNOWN_COMPOUNDS.values())


def pit_stop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: timed laps with a pit entry."""
    return _summary(spark, root).select("event_id", "driver", "num_pit_stops")


def speed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: mean and top first-trap speed over timed laps."""
    return _summary(spark, root).select("event_id", "driver", "avg_speed", "max_speed")


def compound_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per race, driver and compound: timed laps and their mean time."""
    return collect.compound_pace(tables.read_table(spark, root, "laps"))


def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event with samples: mean air temperature, humidity and any rain."""
    return collect.weather_summary(tables.read_table(spark, root, "weather_samples"))


def join_lap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned results joined to lap statistics on race and driver code."""
    return collect.join_lap_summary(_clean(spark, root), _summary(spark, root)).select(
        "event_id", "driver_abbreviation", "finish_position", "avg_lap_time",
        "total_laps_completed")


def attach_race_context(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned results with the race's date, circuit, country and weather."""
    context = collect.race_context(tables.read_schedule(spark, root),
                                   tables.read_table(spark, root, "weather_samples"))
    joined = _clean(spark, root).join(context, on="event_id", how="left")
    return joined.select("event_id", "driver_abbreviation", "race_date", "circuit_name",
                         "country", "avg_air_temp", "avg_humidity",
                         F.coalesce(F.col("rainfall"), F.lit(False)).alias("rainfall"))


def winner_laps(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Each lap of each race winner, optionally only the first ``n``."""
    return collect.winner_laps(tables.read_table(spark, root, "race_results"),
                               tables.read_table(spark, root, "laps"), n)


def top_results(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` cars of each race's latest classification."""
    results = tables.read_table(spark, root, "race_results")
    return collect.top_results(collect.latest_result_deliveries(results), n)
