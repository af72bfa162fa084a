"""Small hand-made tables for the cases that the shared test tables lack."""

from __future__ import annotations

from datetime import datetime
from statistics import median

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pitwall.functions.columns import matches
from pitwall.operators import collect
from pitwall.operators.features import unfilled_features
from pitwall.operators.maintain import replace_races, union_batches
from pitwall.operators.models import best_before_patience_ends
from pitwall.plans import modeling, reports
from pitwall.plans.collection import entries
from pitwall.plans.features import circuit_visits
from pitwall.plans.updates import stale_races
from pitwall.sources.files import read_csv, write_csv
from pitwall.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_ignores_the_case_of_accented_letters(spark):
    df = spark.createDataFrame([("Ästad",), ("Other",), (None,)], "name string")
    assert [r.name for r in df.filter(matches("name", "äSTAD")).collect()] == ["Ästad"]


def test_csv_keeps_edge_spaces_empty_texts_and_line_breaks(spark, tmp_path):
    texts = [" both ", "", None, "two\nlines", 'a "quote", comma', "\\", "\\\\x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    write_csv(df, str(tmp_path / "out"))
    assert [r.t for r in read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("i").collect()] == texts


def test_missing_csv_is_an_empty_table_only_on_request(spark, tmp_path):
    assert read_csv(spark, str(tmp_path / "none"), "a int", missing_ok=True).count() == 0


def test_laps_cross_one_exchange(spark, small):
    laps = collect.distinct_laps(read_table(spark, small, "laps"))
    plan = plan_of(laps.groupBy("event_id", "driver").count())
    assert plan.count("Exchange") == 1


def test_one_season_reports_filter_every_scan(spark, small):
    for report in (reports.season_slice, reports.race_calendar, reports.wins_by_driver, reports.active_drivers):
        scans = [line for line in plan_of(report(spark, small)).splitlines() if "FileScan" in line]
        big = [s for s in scans if "laps.parquet" in s or "race_results.parquet" in s]
        assert big and all("2025" in s.split("PushedFilters")[1] for s in big), report.__name__


def test_named_races_lose_their_rows_even_without_new_ones(spark):
    old = spark.createDataFrame([Row(series_id=1, year=2024, race_name=n, v=1) for n in "ab"])
    left = replace_races(old, old.limit(0), races=old.filter("race_name = 'a'"))
    assert [r.race_name for r in left.collect()] == ["b"]


def test_union_of_batches_aligns_names(spark):
    a, b = spark.createDataFrame([(1, 2)], "x int, y int"), spark.createDataFrame([(3, 4)], "z int, x int")
    assert sorted(map(tuple, union_batches(a, b).select("x", "y", "z").collect())) == [(1, 2, None), (4, None, 3)]


def test_no_race_is_stale_after_a_build_of_everything(spark, tiny):
    assert stale_races(spark, tiny, datetime(2100, 1, 1)).count() == 0
    assert stale_races(spark, tiny).count() > 0


def test_undated_visits_come_last_by_season_then_name(spark):
    rows = [("2021 Z", 2021, "Z GP", None), ("2022 A", 2022, "A GP", None), ("2023 B", 2023, "B GP", datetime(2023, 5, 1))]
    df = spark.createDataFrame([(1, y, n, d, "Ring", "AAA", 5, 0, "x") for _, y, n, d in rows], (
        "series_id bigint, year int, race_name string, race_date timestamp_ntz, circuit_name string, "
        "driver_abbreviation string, finish_position int, on_podium int, team_name string"))
    got = {(r.year, r.race_name): r.circuit_experience for r in circuit_visits(df).collect()}
    assert got == {(2023, "B GP"): 0, (2021, "Z GP"): 1, (2022, "A GP"): 2}


def test_entries_without_team_or_circuit_are_kept_on_request(spark, odd):
    rows = entries(spark, odd)
    rows = rows.withColumn("circuit_name", F.when(F.col("driver_abbreviation") > "M", F.col("circuit_name")))
    whole, some = unfilled_features(rows, whole=True), unfilled_features(rows)
    lone = whole.filter(F.col("circuit_name").isNull())
    assert whole.count() == rows.count() > some.count() > 0 and lone.count() > 0
    assert lone.filter("circuit_historical_avg_finish <> 10 OR circuit_difficulty IS NOT NULL").count() == 0


def test_training_stops_when_patience_ends():
    taken = []
    losses = [5, 4, 3, 3, 6, 3.5, 2, 1]
    attempts = ((taken.append(i) or i, loss) for i, loss in enumerate(losses))
    assert best_before_patience_ends(attempts, 3) == 2 and taken == [0, 1, 2, 3, 4, 5]
    assert best_before_patience_ends(iter([("only", float("nan"))]), 3) == "only"


def test_snapshot_computes_only_the_features_asked_for(spark, tiny, monkeypatch):
    written = []
    monkeypatch.setattr(modeling, "materialize", lambda df, name: written.extend(df.columns) or df)
    modeling.latest_snapshot(spark, tiny)
    assert len(written) == 9


def test_medians_are_filled_from_entries_built_once(spark, odd):
    filled = modeling.fill_medians(spark, odd)
    assert not [f for f in filled.inputFiles() if "laps.parquet" in f]  # the laps are not reduced again for the result
    before = entries(spark, odd).select(filled.columns)
    assert filled.count() == before.count() and filled.dtypes == before.dtypes
    known = [r.avg_air_temp for r in before.collect() if r.avg_air_temp is not None]
    gaps = before.filter("avg_air_temp IS NULL").select("series_id", "year", "race_name", "driver_abbreviation")
    values = [r.avg_air_temp for r in filled.join(gaps, gaps.columns).collect()]
    assert values and values == pytest.approx([median(known)] * len(values))
