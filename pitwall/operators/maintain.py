"""Keeping the entries table current: unions, upserts, race replacement and
backfills, as DataFrame operations and as writes to a stored table.

Merges are anti-joins plus unions on the entry or race key, so no step sorts
or ranks the whole table; only the keys of the incoming batch are shuffled
against the existing rows (or broadcast when Spark measures them as small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.collect import LAP_KEY, assemble_entries, completed_races
from pitwall.session import materialize
from pitwall.sources.files import ENTRIES_PARTITIONS, empty_partitions, read_entries, write_entries
from pitwall.sources.schemas import ENTRY_KEY, RACE_KEY
from pitwall.sources.tables import RaceFeeds


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union of batches aligned by column name; a column absent from a batch
    is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def upsert_entries(existing: DataFrame, new: DataFrame, key: Sequence[str] = ENTRY_KEY) -> DataFrame:
    """Merge a later batch: a key present in ``new`` takes its new row, every
    other existing row survives unchanged."""
    key = list(key)
    kept = existing.join(new.select(*key).distinct(), on=key, how="left_anti")
    return kept.unionByName(new.select(*existing.columns))


def replace_races(existing: DataFrame, new: DataFrame, race_key: Sequence[str] = RACE_KEY,
                  races: DataFrame | None = None) -> DataFrame:
    """Replace whole races: every existing row of a race present in ``new`` is
    dropped (drivers not re-sent disappear) and the new rows added. An empty
    batch leaves the table unchanged; applying a batch twice equals once.
    ``races`` names more races to drop, whether or not they have new rows."""
    race_key = list(race_key)
    gone = new.select(*race_key)
    gone = gone.unionByName(races.select(*race_key)) if races is not None else gone
    kept = existing.join(gone.distinct(), on=race_key, how="left_anti")
    return kept.unionByName(new.select(*existing.columns))


def missing_races(existing: DataFrame, required: DataFrame) -> DataFrame:
    """Distinct required race keys with no row in ``existing``."""
    return (required.select(*RACE_KEY).distinct()
            .join(existing.select(*RACE_KEY).distinct(), on=RACE_KEY, how="left_anti"))


def feeds_for_races(feeds: RaceFeeds, races: DataFrame) -> RaceFeeds:
    """The feeds restricted to the events of the given race keys, so that
    only those races are rebuilt."""
    events = feeds.events.join(
        races.withColumnRenamed("race_name", "event_name"),
        on=["series_id", "year", "event_name"], how="left_semi")
    ids = events.select("event_id")
    return RaceFeeds(
        events=events,
        results=feeds.results.join(ids, on="event_id", how="left_semi"),
        laps=feeds.laps.join(ids, on="event_id", how="left_semi"),
        weather=feeds.weather.join(ids, on="event_id", how="left_semi"),
    )


def build_races(feeds: RaceFeeds, races: DataFrame, as_of=None) -> DataFrame:
    """Entries of the given races only, built from the raw feeds."""
    sub = feeds_for_races(feeds, races)
    return assemble_entries(sub.events, sub.results, sub.laps, sub.weather, as_of=as_of)


def backfill_races(existing: DataFrame, required: DataFrame, feeds: RaceFeeds) -> DataFrame:
    """Add every required race missing from ``existing`` that the feeds can
    build; races already present are untouched and races without data add
    nothing."""
    built = materialize(build_races(feeds, missing_races(existing, required)), "backfill-batch")
    return replace_races(existing, built)


def upsert_stored(spark: SparkSession, existing_path: str, new: DataFrame, out_path: str) -> DataFrame:
    """Upsert ``new`` into the table stored at ``existing_path`` and write the
    result to ``out_path``, a different location: a plan never overwrites
    the files it reads."""
    if existing_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("the merged table must be written to a new location")
    merged = upsert_entries(read_entries(spark, existing_path), materialize(new, "upsert-batch"))
    write_entries(merged, out_path)
    return read_entries(spark, out_path)


def replace_stored_races(spark: SparkSession, path: str, new: DataFrame,
                         races: DataFrame | None = None) -> DataFrame:
    """Replace the races of ``new``, and those of ``races``, in the table stored at ``path``,
    rewriting only the (series, season) partitions they fall in.

    The replacement content of those partitions (their surviving rows plus the
    new ones) is written under the checkpoint folder first, so the overwrite
    never reads the files it replaces. A season that loses its last race is
    left without rows. Returns the stored table.
    """
    stored = read_entries(spark, path)
    new = materialize(new.select(*stored.columns), "replacement-batch")
    parts = new.select(*ENTRIES_PARTITIONS)
    parts = (parts.unionByName(races.select(*ENTRIES_PARTITIONS)) if races is not None else parts).distinct()
    affected = stored.join(parts, on=ENTRIES_PARTITIONS, how="left_semi")
    content = materialize(replace_races(affected, new, races=races), "entries-replacement")
    emptied = affected.select(*ENTRIES_PARTITIONS).distinct().join(content, on=ENTRIES_PARTITIONS, how="left_anti")
    emptied = materialize(emptied, "emptied-partitions")
    write_entries(content, path, overwrite_partitions=True)
    empty_partitions(stored, path, emptied, ENTRIES_PARTITIONS)
    return read_entries(spark, path)


def missing_cars(entries: DataFrame, feeds: RaceFeeds) -> DataFrame:
    """Cars that ran or were classified in a race but have no row in ``entries``, with the reason.

    ``reason`` is the first that applies: ``no_result`` (in no result row), ``no_driver_code`` (none of
    its results names a driver), ``no_laps`` (no lap of the race has one of its codes), ``no_timed_lap``
    (none of these is timed), else ``other``. ``timed_laps`` counts the laps that the entries lack.
    """
    races = completed_races(feeds.events).select("event_id", "series_id", "year", F.col("event_name").alias("race_name"))
    car = ["event_id", "driver_number"]
    laps = feeds.laps.select(*LAP_KEY, "driver_number", (F.col("lap_time_ms").isNotNull()).alias("timed")).repartition("event_id").distinct()
    coded = feeds.results.groupBy(*car).agg(F.collect_set("abbreviation").alias("codes"))
    driven = laps.groupBy(*car).agg(F.count_if("timed").alias("timed_laps"))
    by_code = laps.groupBy("event_id", F.col("driver").alias("code")).agg(F.max("timed").alias("timed"))
    found = coded.select(*car, F.explode("codes").alias("code")).join(by_code, ["event_id", "code"]).groupBy(*car).agg(F.max("timed").alias("timed"))
    stored = entries.select(*RACE_KEY, "driver_number").join(races, RACE_KEY).select(*car).distinct()
    cars = coded.join(driven, car, "full").join(found, car, "left").join(stored, car, "left_anti").join(races, "event_id")
    reason = (F.when(F.col("codes").isNull(), "no_result").when(F.size("codes") == 0, "no_driver_code")
              .when(F.col("timed").isNull(), "no_laps").when(~F.col("timed"), "no_timed_lap").otherwise("other"))
    return cars.select("event_id", *RACE_KEY, "driver_number", reason.alias("reason"), F.coalesce("timed_laps", F.lit(0)).alias("timed_laps"))
