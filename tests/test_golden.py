"""Hand-checkable cases: small tables built here, with results worked out by
hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitwall.operators import collect, features, maintain, models, reports
from pitwall.sources.schemas import ENTRIES, ENTRIES_COLUMNS

LAPS_SCHEMA = ("event_id bigint, driver string, lap_number int, lap_time_ms bigint, "
               "compound string, pit_in_ms bigint, speed_i1 double")


def approx(x, rel=1e-4):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_four_laps_reduce_to_one_entry(spark):
    laps = spark.createDataFrame([
        (1, "AAA", 1, 90000, "SOFT", None, 300.0),
        (1, "AAA", 2, 92000, "SOFT", 5000, 310.0),
        (1, "AAA", 3, None, "MEDIUM", 6000, 320.0),
        (1, "AAA", 4, 94000, "HARD", None, None),
        # a delivery copy of lap 4 counts once
        (1, "AAA", 4, 94000, "HARD", None, None),
    ], LAPS_SCHEMA)
    row = features.strategy_scores(collect.lap_summary(laps)).first()
    assert row.avg_lap_time == approx(92.0)
    assert row.fastest_lap_time == approx(90.0)
    assert row.slowest_lap_time == approx(94.0)
    assert row.lap_time_std == approx(2.0)
    assert row.lap_time_variance == approx(0.021739)
    assert row.lap_time_range == approx(4.0)
    assert (row.total_laps_completed, row.num_pit_stops) == (3, 1)
    assert (row.soft_tire_laps, row.medium_tire_laps, row.hard_tire_laps) == (2, 0, 1)
    assert (row.intermediate_tire_laps, row.wet_tire_laps) == (0, 0)
    assert row.tire_strategy_score == approx(1.1)
    assert row.pit_stop_efficiency == approx(0.5)
    assert row.consistency_score == approx(43.9771)
    assert row.avg_speed == approx(305.0)
    assert row.max_speed == approx(310.0)


def test_single_lap_and_unknown_compound(spark):
    laps = spark.createDataFrame([
        (1, "BBB", 1, 91000, "TEST_UNKNOWN", None, None),
        (1, "CCC", 1, None, "SOFT", None, None),
    ], LAPS_SCHEMA)
    rows = {r.driver: r for r in collect.lap_summary(laps).collect()}
    # an untimed-only driver has no row at all
    assert set(rows) == {"BBB"}
    one = rows["BBB"]
    assert one.total_laps_completed == 1
    assert one.soft_tire_laps == one.medium_tire_laps == one.hard_tire_laps == 0
    assert one.lap_time_std is None and one.lap_time_variance is None
    assert one.avg_speed is None


SIX_RACES = [
    # circuit, finish, points
    ("X", 1, 25.0), ("Y", 2, 18.0), ("Z", 99, 0.0), ("X", 3, 15.0), ("Y", 4, 12.0), ("X", 1, 25.0),
]

ENTRY_SCHEMA = ("series_id bigint, year int, race_name string, race_date timestamp_ntz, "
                "circuit_name string, driver_abbreviation string, team_name string, "
                "grid_position int, finish_position int, on_podium int, points_scored double")


def six_race_entries(spark):
    rows = []
    for i, (circuit, finish, points) in enumerate(SIX_RACES, start=1):
        rows.append((1, 2024, f"Race {i}", dt.datetime(2024, i, 1), circuit, "DRV", "Team A",
                     i, finish, int(finish <= 3), points))
    # rows given in reverse: results must not depend on input order
    return spark.createDataFrame(list(reversed(rows)), ENTRY_SCHEMA)


def test_driver_windows_over_six_races(spark):
    out = features.add_driver_features(six_race_entries(spark)).orderBy("race_date").collect()

    def col(name):
        return [r[name] for r in out]

    assert col("recent_podiums_3") == [1, 2, 2, 2, 1, 2]
    assert col("recent_podiums_5") == [1, 2, 2, 3, 3, 3]
    assert col("is_hot_streak") == [0, 1, 1, 1, 0, 1]
    assert col("recent_points_avg_5") == [approx(v) for v in (25, 21.5, 14.3333, 14.5, 14, 14)]
    assert col("recent_finish_avg_3") == [approx(v) for v in (1, 1.5, 34, 34.6667, 35.3333, 2.6667)]
    assert col("performance_trend") == [approx(v) for v in (0, -7, -12.5, -4.8, -2.9, 2.6)]
    assert col("season_points_cumulative") == [25, 43, 43, 58, 70, 95]
    assert col("circuit_historical_podiums") == [0, 0, 0, 1, 1, 2]
    assert col("circuit_historical_avg_finish") == [approx(v) for v in (10, 10, 10, 1, 2, 2)]
    assert col("circuit_experience") == [0, 0, 0, 1, 1, 2]


def test_null_points_inside_a_slope_frame_gives_zero(spark):
    df = six_race_entries(spark).withColumn(
        "points_scored", F.when(F.col("race_name") == "Race 2", None).otherwise(F.col("points_scored")))
    out = features.add_driver_features(df).orderBy("race_date").collect()
    # every frame that holds race 2 (races 2..6) has a NULL; race 1 has one row
    assert [r.performance_trend for r in out] == [0.0] * 6
    # running season points stay NULL on the NULL row and resume after it
    assert [r.season_points_cumulative for r in out] == [25, None, 25, 40, 52, 77]


def test_standings_share_rank_and_gap(spark):
    rows = [(1, 2024, "R", dt.datetime(2024, 5, 1), d, p) for d, p in (("A", 43.0), ("B", 43.0), ("C", 30.0))]
    df = spark.createDataFrame(rows, "series_id bigint, year int, race_name string, race_date timestamp_ntz, "
                                     "driver_abbreviation string, season_points_cumulative double")
    out = {r.driver_abbreviation: r for r in
           features.points_gap_to_leader(features.championship_position(df)).collect()}
    assert [out[d].championship_position for d in "ABC"] == [1, 1, 3]
    assert [out[d].points_gap_to_leader for d in "ABC"] == [0, 0, 13]


def test_median_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert models.column_medians(df, ["v"]) == {"v": 2.5}
    filled = models.fill_medians(df, ["v"]).collect()
    assert sorted(r.v for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]
    scaler = models.Standardizer.fit(df, ["v"])
    assert scaler.means["v"] == approx(4.0)
    assert scaler.scales["v"] == approx(3.5355)


def test_all_null_column_median_falls_back_to_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert models.column_medians(df, ["v"]) == {"v": 0.0}


GOLDEN_LABELS = [1, 1, 0, 1, 0, 0, 0, 0]
GOLDEN_SCORES = [0.9, 0.7, 0.7, 0.5, 0.4, 0.2, 0.2, 0.1]


def golden_scored(spark, model="m", threshold=0.5):
    rows = [(model, y, p, int(p > threshold)) for y, p in zip(GOLDEN_LABELS, GOLDEN_SCORES)]
    return spark.createDataFrame(rows, "model string, label int, probability double, prediction int")


def entry_rows(spark, rows):
    """Entries rows keyed by (race, driver) with a marker in team_name."""
    full = []
    for race, driver, marker in rows:
        values = {c: None for c in ENTRIES_COLUMNS}
        values.update(series_id=1, year=2024, race_name=race, driver_abbreviation=driver,
                      team_name=marker, finish_position=5, on_podium=0, rainfall=False)
        full.append(tuple(values[c] for c in ENTRIES_COLUMNS))
    return spark.createDataFrame(full, ENTRIES)


def keys(df):
    return sorted((r.race_name, r.driver_abbreviation, r.team_name) for r in df.collect())


def test_upsert_replace_and_backfill(spark):
    table = entry_rows(spark, [("R1", "A", "old"), ("R1", "B", "old"), ("R2", "A", "old"), ("R2", "B", "old")])
    batch = entry_rows(spark, [("R2", "A", "new"), ("R2", "C", "new")])
    assert keys(maintain.upsert_entries(table, batch)) == [
        ("R1", "A", "old"), ("R1", "B", "old"), ("R2", "A", "new"), ("R2", "B", "old"), ("R2", "C", "new")]
    assert keys(maintain.replace_races(table, batch)) == [
        ("R1", "A", "old"), ("R1", "B", "old"), ("R2", "A", "new"), ("R2", "C", "new")]
    # applying the same batch twice equals applying it once
    twice = maintain.replace_races(maintain.replace_races(table, batch), batch)
    assert keys(twice) == keys(maintain.replace_races(table, batch))
    assert keys(maintain.upsert_entries(maintain.upsert_entries(table, batch), batch)) == \
        keys(maintain.upsert_entries(table, batch))
    # an empty batch changes nothing
    assert keys(maintain.replace_races(table, batch.limit(0))) == keys(table)


def test_missing_races_of_required_list(spark):
    table = entry_rows(spark, [("R1", "A", "x"), ("R2", "A", "x")])
    required = spark.createDataFrame([(1, 2024, "R2", "calendar"), (1, 2024, "R3", "calendar"),
                                      (1, 2024, "R3", "announced")],
                                     "series_id bigint, year int, race_name string, source string")
    assert [r.race_name for r in maintain.missing_races(table, required).collect()] == ["R3"]


def test_grid_zero_sets_every_flag(spark):
    df = spark.createDataFrame([(0,), (2,), (5,), (10,), (11,), (99,)], "grid_position int")
    out = [(r.starts_top10, r.starts_top5, r.starts_front_row) for r in features.grid_flags(df).collect()]
    assert out == [(1, 1, 1), (1, 1, 1), (1, 1, 0), (1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_completeness_of_a_year_without_races(spark):
    df = entry_rows(spark, [("R1", "A", "x"), ("R1", "B", "x")])
    out = {r.year: r for r in reports.completeness(df, years=[2023, 2024]).collect()}
    assert out[2023].completeness_pct == 0
    assert out[2024].completeness_pct == approx(2 / 20 * 100)


def test_cv_of_nonpositive_mean_is_zero(spark):
    laps = spark.createDataFrame([(1, "Z", 1, 0, "SOFT", None, None), (1, "Z", 2, 0, "SOFT", None, None)],
                                 LAPS_SCHEMA)
    assert collect.lap_summary(laps).first().lap_time_variance == 0.0


def test_lap_seconds_keep_minutes(spark):
    laps = spark.createDataFrame([(1, "Y", 1, 125432, "SOFT", None, None)], LAPS_SCHEMA)
    assert math.isclose(collect.valid_laps(laps).first().lap_seconds, 125.432)


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_exact_medians_match_brute_force(spark, buckets):
    import random

    import numpy as np

    from pitwall.operators.ordering import exact_medians

    rng = random.Random(buckets)
    rows = []
    for i in range(101):
        rows.append((
            float(rng.randint(-5, 5)),                     # many ties
            rng.random() * 100 if i % 4 else None,         # NULLs, even count left
            1.0 if i == 50 else None,                      # one value
            None,                                          # no value at all
            float(i % 2),                                  # two values, half each
        ))
    cols = ["ties", "gappy", "single", "empty", "halves"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = {r["column"]: r["median"] for r in exact_medians(df, cols, buckets=buckets).collect()}
    assert "empty" not in got
    for c in cols[:3] + cols[4:]:
        values = [r[cols.index(c)] for r in rows if r[cols.index(c)] is not None]
        assert got[c] == approx(float(np.median(values)), rel=1e-12), c
