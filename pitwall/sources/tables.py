"""Readers for landed raw tables.

Each table lives under a root folder as ``<root>/<name>.parquet`` (one file or a
folder of files, possibly partitioned). Reads are lazy: filters and projections
written after a read reach the Parquet scan as pushed filters and a pruned
read schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import (
    LAPS,
    RACE_EVENTS,
    RACE_RESULTS,
    RAW_TABLES,
    WEATHER_SAMPLES,
    TableSpec,
)


class MissingColumnError(ValueError):
    """A landed table lacks a column its declaration requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto a declared schema.

    Fails on an absent required column, adds absent optional columns as typed
    NULLs and casts present ones to their declared type. NaN reads as NULL. Extra columns are
    dropped, so the scan reads only declared columns that are used downstream.
    """
    present = set(df.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnError(f"{spec.name} lacks required column(s): {', '.join(missing)}")
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            field = df.schema[name]
            value = F.col(name) if field.dataType == dtype else F.col(name).cast(dtype)
            if field.dataType.typeName() in ("double", "float"):
                value = F.when(~F.isnan(name), value)
            cols.append(value.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name, conformed to its declared schema."""
    spec = RAW_TABLES[name]
    return conform(spark.read.parquet(table_path(root, name)), spec)


def _selection(df: DataFrame, years: Iterable[int] | None, races: Iterable[str] | None,
               race_col: str) -> DataFrame:
    if years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    if races is not None:
        df = df.filter(F.col(race_col).isin(list(races)))
    return df


@dataclass(frozen=True)
class Sessions:
    """Results, laps and weather of a set of race sessions."""

    results: DataFrame
    laps: DataFrame
    weather: DataFrame


def read_sessions(spark: SparkSession, root: str, years: Iterable[int] | None = None,
                  races: Iterable[str] | None = None) -> Sessions:
    """Load results, laps and weather of chosen seasons and races.

    ``years`` and ``races`` (exact race names) default to everything; both
    become filters on the scan. Rows are returned as stored, not deduplicated.
    """
    years = None if years is None else list(years)
    races = None if races is None else list(races)
    return Sessions(
        results=_selection(conform(spark.read.parquet(table_path(root, RACE_RESULTS.name)), RACE_RESULTS),
                           years, races, "race_name"),
        laps=_selection(conform(spark.read.parquet(table_path(root, LAPS.name)), LAPS),
                        years, races, "race_name"),
        weather=_selection(conform(spark.read.parquet(table_path(root, WEATHER_SAMPLES.name)), WEATHER_SAMPLES),
                           years, races, "race_name"),
    )


def read_schedule(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Load the event calendar of chosen seasons (default: all)."""
    events = read_table(spark, root, RACE_EVENTS.name)
    return _selection(events, years, None, "event_name")


@dataclass(frozen=True)
class RaceFeeds:
    """The four raw feeds the entries table is built from."""

    events: DataFrame
    results: DataFrame
    laps: DataFrame
    weather: DataFrame


def read_feeds(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> RaceFeeds:
    """Read calendar, results, laps and weather under ``root``, of all seasons or of ``years``."""
    years = None if years is None else list(years)
    sessions = read_sessions(spark, root, years)
    return RaceFeeds(read_schedule(spark, root, years), sessions.results, sessions.laps, sessions.weather)
