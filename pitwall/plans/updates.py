"""Keeping a stored entries table current: updating one race, and finding races
whose stored rows no longer match the feeds."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.collect import assemble_entries
from pitwall.operators.maintain import build_races, missing_cars, replace_stored_races
from pitwall.operators.reports import race_podium
from pitwall.session import materialize, scratch_path
from pitwall.sources.files import read_entries
from pitwall.sources.schemas import ENTRY_KEY, RACE_KEY
from pitwall.sources.tables import read_feeds

LOG = logging.getLogger(__name__)
#: Entry columns that a corrected result delivery can change.
RESULT_COLUMNS = ["driver_number", "team_name", "grid_position", "finish_position", "points_scored"]


def update_race(spark: SparkSession, root: str, entries_path: str, race: tuple[int, int, str]) -> DataFrame:
    """Rebuild one race (series_id, year, race_name) from the feeds, replace it in
    the entries table stored at ``entries_path``, log its podium and return the
    stored table. A race that gives no rows leaves the table as it was.
    """
    wanted = spark.createDataFrame([race], "series_id bigint, year int, race_name string")
    rebuilt = materialize(build_races(read_feeds(spark, root, [race[1]]), wanted), "race-update")
    if not rebuilt.limit(1).count():
        LOG.warning("%s %s: the feeds give no rows; the stored table is unchanged", race[2], race[1])
        return read_entries(spark, entries_path)
    stored = replace_stored_races(spark, entries_path, rebuilt)
    for row in race_podium(rebuilt, wanted).collect():  # three rows, or more in a dead heat
        LOG.info("%s %s: %s", race[2], race[1], row.asDict())
    return stored


def stale_races(spark: SparkSession, root: str, last_build: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Races whose entries changed since a table was built from what had landed
    before ``last_build``: numbers of drivers ``added``, ``removed``, ``corrected``
    (another result) and with ``late_laps``. Races without a difference are absent.
    """
    feeds = read_feeds(spark, root)
    then = F.lit(last_build)
    old = assemble_entries(feeds.events, feeds.results.filter(F.col("delivered_at") < then),
                           feeds.laps.filter(F.col("received_at") < then), feeds.weather)
    new = assemble_entries(feeds.events, feeds.results, feeds.laps, feeds.weather)
    compared = [*RESULT_COLUMNS, "total_laps_completed"]
    side = lambda df, name: df.select(*ENTRY_KEY, F.struct(*compared).alias(name))
    both = side(old, "old").join(side(new, "new"), on=ENTRY_KEY, how="full")
    same = F.lit(True)
    for c in RESULT_COLUMNS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    late = ~F.col("old.total_laps_completed").eqNullSafe(F.col("new.total_laps_completed"))
    counts = both.groupBy(*RACE_KEY).agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(kept & ~same).alias("corrected"), F.count_if(kept & late).alias("late_laps"))
    return counts.filter("added + removed + corrected + late_laps > 0")


def missing_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cars without a row in the entries table and why (see
    :func:`pitwall.operators.maintain.missing_cars`). Their raw rows are written with the reason to
    ``out/results`` and ``out/laps`` (default: a fresh folder under the checkpoint directory), and the
    number of cars per reason is logged."""
    feeds = read_feeds(spark, root)
    entries = assemble_entries(feeds.events, feeds.results, feeds.laps, feeds.weather)
    missing = materialize(missing_cars(entries, feeds), "missing-entries")
    out = out or scratch_path(spark, "quarantine")
    for name, raw in (("results", feeds.results), ("laps", feeds.laps)):
        raw.join(missing.select("event_id", "driver_number", "reason"), ["event_id", "driver_number"]).write.mode("overwrite").parquet(f"{out}/{name}")
    for row in missing.groupBy("reason").count().orderBy("reason").collect():  # at most five reasons
        LOG.info("%s: %d cars without entries", row["reason"], row["count"])
    return missing
