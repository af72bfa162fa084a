"""Keeping stored entries and features current while races land, are corrected and lose their rows.

The landed feeds are parts of the shared test tables, delivered in steps.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duckdb_frame

from pitwall.operators.features import add_features
from pitwall.operators.maintain import replace_stored_races
from pitwall.plans.collection import build_entries
from pitwall.plans.sql import statement
from pitwall.plans.updates import missing_entries, update_race
from pitwall.session import materialize
from pitwall.sources.files import read_entries, write_entries, write_table
from pitwall.streaming.ingest import read_features, start_ingest
from pitwall.streaming.order import race_order, start_order

TABLES = ("race_events", "weather_samples", "laps")


@pytest.fixture
def landing(spark, tiny, tmp_path):
    """Feeds without the results; ``land`` delivers results, ``announce`` manifests."""
    root = str(tmp_path / "feeds")
    for name in TABLES:
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    results = spark.read.parquet(f"{tiny}/race_results.parquet")
    manifests = spark.read.parquet(f"{tiny}/race_manifests.parquet")

    class Landing:
        path = root
        events = [r.event_id for r in manifests.join(results, "event_id", "left_semi").select("event_id").distinct().orderBy("event_id").collect()]

        def land(self, events, change=None):
            rows = results.filter(F.col("event_id").isin(events))
            (change(rows) if change else rows).write.mode("append").parquet(f"{root}/race_results.parquet")

        def announce(self, events):
            rows = manifests.filter(F.col("event_id").isin(events)).dropDuplicates(["event_id"])
            rows.coalesce(1).write.mode("append").parquet(f"{root}/race_manifests.parquet")

    return Landing()


def test_stored_tables_follow_every_batch(spark, landing, tmp_path):
    entries, features, progress = (str(tmp_path / n) for n in ("entries", "features", "progress"))
    landing.land(landing.events)
    seen = set()

    def drain(*announced):
        for events in announced:
            landing.announce(events)
            seen.update(events)
        start_ingest(spark, landing.path, entries, progress, features, max_files_per_trigger=1).awaitTermination()
        names = spark.read.parquet(f"{landing.path}/race_events.parquet").filter(F.col("event_id").isin(sorted(seen)))
        names = names.select("series_id", "year", F.col("event_name").alias("race_name"))
        expected = build_entries(spark, landing.path).join(names, ["series_id", "year", "race_name"], "left_semi")
        stored = read_entries(spark, entries)
        assert_same_rows(stored.toPandas(), expected.select(*stored.columns).toPandas())
        assert_same_rows(read_features(spark, features).toPandas(), add_features(stored).toPandas(), rel=1e-6)
        return materialize(stored, "stored-then")  # later batches replace its files

    late, *others = landing.events
    first = drain(others[1:2], others[2:4])  # two batches, then a stop
    assert first.count() > 0
    later = lambda rows: rows.withColumns({"position": 21 - F.col("position"), "batch_id": F.col("batch_id") + 10**9,
                                           "delivered_at": F.col("delivered_at") + F.expr("INTERVAL 900 DAYS")})
    landing.land(others[1:2], later)  # a correction, announced together with a race from before all others
    second = drain(others[1:2], [late])
    changed = first.exceptAll(second).count()
    assert changed > 0 and second.count() > first.count()
    assert drain().exceptAll(second).count() == 0  # nothing new has landed


def test_a_season_that_loses_its_only_race_is_empty(spark, tiny, tmp_path):
    path = str(tmp_path / "entries")
    rows = build_entries(spark, tiny)
    race = rows.select("series_id", "year", "race_name").orderBy("year", "race_name").first()
    only = (F.col("year") != race.year) | (F.col("race_name") == race.race_name)
    write_entries(rows.filter(only & (F.col("series_id") == race.series_id)), path)
    before = read_entries(spark, path).count()
    gone = spark.createDataFrame([race])
    left = replace_stored_races(spark, path, rows.limit(0), gone)
    assert 0 < left.count() < before and left.filter(F.col("year") == race.year).count() == 0
    back = replace_stored_races(spark, path, rows.join(gone, list(race.asDict()), "left_semi"))
    assert back.count() == before


def test_one_race_is_updated_and_all_others_stay(spark, tiny, tmp_path, caplog):
    path = str(tmp_path / "entries")
    rows = build_entries(spark, tiny)
    race = tuple(rows.select("series_id", "year", "race_name").first())
    stale = rows.withColumn("points_scored", F.lit(-1.0))
    write_entries(stale.filter(F.col("driver_abbreviation") > "C"), path)
    named = (F.col("series_id") == race[0]) & (F.col("year") == race[1]) & (F.col("race_name") == race[2])
    with caplog.at_level("INFO"):
        for _ in range(2):
            stored = update_race(spark, tiny, path, race)
            assert_same_rows(stored.filter(named).toPandas(), rows.filter(named).toPandas())
            assert stored.filter(~named & (F.col("points_scored") != -1)).count() == 0
        assert "finish_position" in caplog.text
        count = stored.count()
        assert update_race(spark, tiny, path, (race[0], race[1], "No such race")).count() == count
        assert "the feeds give no rows" in caplog.text


def test_appending_twice_gives_every_row_twice(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    write_table(rows, "appended_entries")
    write_table(rows, "appended_entries", "append")
    assert sorted(r.x for r in spark.table("appended_entries").collect()) == [1, 1, 2, 2]
    write_table(rows, "appended_entries")
    assert spark.table("appended_entries").count() == 2
    spark.sql("DROP TABLE appended_entries")


def test_running_order_with_late_and_repeated_laps(spark, tiny, tmp_path):
    root, progress, checkpoint = (str(tmp_path / n) for n in ("feeds", "order", "checkpoint"))
    events = spark.read.parquet(f"{tiny}/race_events.parquet")
    laps = spark.read.parquet(f"{tiny}/laps.parquet")
    land = lambda rows: rows.coalesce(1).write.mode("append").parquet(f"{root}/laps.parquet")
    follow = lambda: start_order(spark, root, progress, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(laps.filter("lap_number BETWEEN 10 AND 30"))
    follow()
    early = race_order(spark, events, progress)
    assert early.agg({"last_lap": "max"}).first()[0] == 30
    land(laps.filter("lap_number > 20"))
    land(laps.filter("lap_number < 15"))  # late, and some of them again
    follow()
    assert_same_rows(race_order(spark, events, progress).toPandas(), duckdb_frame(tiny, statement("live_race_order")))


def test_rows_of_missing_cars_are_set_apart(spark, tiny, tmp_path, caplog):
    with caplog.at_level("INFO"):
        missing = missing_entries(spark, tiny, str(tmp_path / "apart")).toPandas()
    assert f"{missing.reason.iloc[0]}: " in caplog.text
    laps = spark.read.parquet(str(tmp_path / "apart" / "laps")).filter("lap_time_ms IS NOT NULL")
    assert laps.select("event_id", "driver", "driver_number", "lap_number").distinct().count() == missing.timed_laps.sum()
