"""Lap analysis and strengths against results worked out by hand or by brute force.

All laps, races and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import collect, laps, strength

EVENTS = [(1, 7, "A GP", "conventional"), (2, 7, "B GP", "sprint"), (3, 8, "C GP", None), (9, 7, "Winter test", "testing")]
EVENT_SCHEMA = "event_id bigint, series_id bigint, event_name string, event_format string"
LAP_SCHEMA = ("event_id bigint, driver string, lap_number int, lap_time_ms bigint, lap_start_time timestamp_ntz, stint int, "
              "compound string, tyre_life double, pit_in_ms bigint, is_accurate boolean")
START = dt.datetime(2024, 3, 31, 0, 59, 0)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, EVENT_SCHEMA)


def lap_table(spark, rows):
    """Rows of event, driver, lap, time in ms, start in seconds, and optionally more columns by name."""
    names = [c.split()[0] for c in LAP_SCHEMA.split(", ")]
    full = []
    for event, driver, number, ms, start, *more in rows:
        row = {"event_id": event, "driver": driver, "lap_number": number, "lap_time_ms": ms, "stint": 1, "is_accurate": True,
               "lap_start_time": START + dt.timedelta(seconds=start)} | (more[0] if more else {})
        full.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(full, LAP_SCHEMA)


def test_weather_is_that_of_the_latest_sample_before(spark):
    schema = "event_id bigint, sample_time timestamp_ntz, air_temp double, track_temp double, humidity double, rainfall boolean"
    at = lambda s: START + dt.timedelta(seconds=s)
    samples = spark.createDataFrame([(1, at(10), 20.0, 30.0, 50.0, False), (1, at(70), None, 31.0, None, True)], schema)
    rows = lap_table(spark, [(1, "A", 1, 1, 5), (1, "A", 2, 1, 10), (1, "A", 2, 1, 10), (1, "A", 3, None, 69.9), (1, "B", 1, 1, 500), (2, "A", 1, 1, 500)])
    got = {(r.event_id, r.driver, r.lap_number): (r.sample_time, r.air_temp, r.rainfall) for r in laps.weather_at_lap(rows, samples).collect()}
    first, second = (at(10), 20.0, False), (at(70), None, True)
    assert got == {(1, "A", 1): (None,) * 3, (1, "A", 2): first, (1, "A", 3): first, (1, "B", 1): second, (2, "A", 1): (None,) * 3}


def test_more_laps_make_more_tasks_not_larger_ones(spark, events, monkeypatch):
    monkeypatch.setattr(collect, "LAPS_PER_TASK", 10)
    table = lap_table(spark, [(race, "AAA", n, 90000, 90 * n) for race in range(1, 101) for n in range(1, 11)])
    for dealt in (laps.race_laps(table), laps.race_laps(table, events=events), collect.distinct_laps(table)):
        assert dealt.rdd.getNumPartitions() == 100
    assert max(r["count"] for r in laps.race_laps(table).groupBy(F.spark_partition_id()).count().collect()) <= 60


def test_lap_chart_with_a_lapped_car_and_a_missing_time(spark, events):
    rows = [(1, "A", 1, 90_000, 0), (1, "A", 2, 90_000, 90), (1, "A", 3, 95_000, 180),
            (1, "B", 1, 91_000, 0), (1, "B", 2, None, 91), (1, "B", 3, 90_000, 179.5), (1, "B", 3, 90_000, 179.5),
            (1, "C", 1, 200_000, 0), (1, "C", 2, 100_000, 200), (1, "C", 3, None, 300), (9, "A", 1, 1, 0)]
    got = {(r.driver, r.lap_number): tuple(r)[3:] for r in laps.gaps_by_lap(events, lap_table(spark, rows)).collect()}
    assert got == {
        ("A", 1): (1, 0, None, 0), ("B", 1): (2, 1, 1, 0), ("C", 1): (3, 110, 109, 0),
        ("B", 2): (1, 0, None, 1), ("A", 2): (2, 0.5, 0.5, 0), ("C", 2): (3, 120.5, 120, 0),
        ("B", 3): (1, 0, None, 0), ("A", 3): (2, 5.5, 5.5, 0)}  # C never ends lap 3


def test_survival_with_stints_cut_short(spark, events):
    rows = []
    def stint(driver, length, stopped, compound="SOFT", event=1):
        rows.extend((event, driver, n, None, n, {"compound": compound, "pit_in_ms": 5 if stopped and n == length - 1 else None}) for n in range(length))
    for driver, length, stopped in (("A", 3, True), ("B", 3, True), ("C", 3, False), ("D", 5, True), ("E", 6, False), ("F", 2, False)):
        stint(driver, length, stopped)
    stint("G", 4, True, None)
    stint("H", 4, True, "WET", 3)
    rows[0][5]["compound"] = rows[1][5]["compound"] = "UNKNOWN"
    got = {(r.series_id, r.compound, r.stint_laps): (r.at_risk, r.ended, round(r.survival, 9)) for r in laps.stint_survival(events, lap_table(spark, rows)).collect()}
    assert got == {(7, "SOFT", 3): (5, 2, 0.6), (7, "SOFT", 5): (2, 1, 0.3), (8, "WET", 4): (1, 1, 0.0)}


def every_division(times, penalty):
    """Total, number of phases and starts of the best division, by trying all."""
    n, best = len(times), None
    for k in range(n):
        for inner in combinations(range(1, n), k):
            starts = (0, *inner, n)
            total = sum(((times[a:b] - times[a:b].mean()) ** 2).sum() for a, b in zip(starts, starts[1:])) + penalty * (k + 1)
            key = (round(total, 3), k, inner)
            best = min(best, key) if best else key
    return [0, *best[2]]


def test_phases_equal_exhaustive_search():
    r = np.random.default_rng(2)
    for _ in range(150):
        times = 1000 * r.integers(80, r.choice([82, 90, 100]), size=r.integers(1, 9)).astype(float)
        penalty = float(r.choice([0.5, 1, 4, 25])) * 1e6
        assert laps.steady_phases(times.astype(np.int64), penalty) == every_division(times, penalty)


def test_uneven_drives_are_divided_together_as_each_alone(monkeypatch):
    r = np.random.default_rng(4)
    for together in (1, 12, 1000):
        monkeypatch.setattr(laps, "LAPS_TOGETHER", together)
        for _ in range(30):
            drives = [1000 * r.integers(80, r.choice([82, 90, 100]), size=n) for n in r.integers(1, 9, size=4)]
            firsts = np.cumsum([0, *map(len, drives[:-1])])
            alone = [int(first) + start for first, times in zip(firsts, drives) for start in every_division(times.astype(float), 4e6)]
            assert [*laps.steady_phases(np.concatenate(drives), 4e6, firsts)] == alone


def test_phases_of_laps_without_a_driver_or_race(spark):
    rows = [(1, None, 1, 80_000, 0), (1, None, 2, 95_000, 80), (1, "A", 7, 90_000, 0), (1, "A", 7, 90_000, 0), (None, "A", 1, 70_000, 0)]
    got = set(map(tuple, laps.pace_changes(lap_table(spark, rows)).collect()))
    assert got == {(1, None, 1, 1, 1, 1, 80.0, None), (1, None, 2, 2, 2, 1, 95.0, 15.0), (1, "A", 1, 7, 7, 1, 90.0, None), (None, "A", 1, 1, 1, 1, 70.0, None)}
    assert laps.pace_changes(lap_table(spark, rows).filter("lap_number > 9")).count() == 0


def test_phases_of_two_drivers(spark):
    slow = [(1, "A", n, 90_000 if n < 6 else 100_000, n) for n in (1, 2, 4, 5, 6, 7, 8)]
    rows = [*slow, slow[0], (1, "A", 3, None, 3), (1, "B", 1, 80_000, 0)]
    got = sorted(map(tuple, laps.pace_changes(lap_table(spark, rows)).collect()))
    assert got == [(1, "A", 1, 1, 5, 4, 90.0, None), (1, "A", 2, 6, 8, 3, 100.0, 10.0), (1, "B", 1, 1, 1, 1, 80.0, None)]


def stints_on_two_compounds(noise: float = 0.0, races=(1, 2), shift: float = 0.0):
    r = np.random.default_rng(6)
    for event in races:
        for d in range(6):
            stop = 5 + 2 * d
            for n in range(1, 25):
                soft = (n <= stop) == (d % 2 == 0)
                age = float(n if n <= stop else n - stop)
                seconds = 90 + d + 0.02 * (25 - n) * event + (0.08 * age if soft else 0.5 + 0.03 * age) + noise * r.normal() + shift * (d == 2)
                yield event, f"D{d}", n, round(seconds * 1e6) / 1e3, 0, {"compound": "SOFT" if soft else "HARD", "tyre_life": age}


def test_slopes_are_recovered_and_equal_one_dense_fit(spark, events):
    whole = lambda rows: lap_table(spark, [(e, d, n, round(ms), s, m) for e, d, n, ms, s, m in rows])
    got = {r.compound: (r.series_id, r.laps, r.seconds_per_lap) for r in laps.tyre_degradation(events, whole(stints_on_two_compounds())).collect()}
    assert got["SOFT"][2] == pytest.approx(0.08, abs=1e-3) and got["HARD"][2] == pytest.approx(0.03, abs=1e-3) and got["SOFT"][1] + got["HARD"][1] == 288
    rows = list(stints_on_two_compounds(0.3))
    got = {r.compound: r.seconds_per_lap for r in laps.tyre_degradation(events, whole(rows)).collect()}
    levels = sorted({(e, d) for e, d, *_ in rows} | {(e, n) for e, _, n, *_ in rows}, key=str)
    design = np.zeros((len(rows), len(levels) + 4))
    for i, (e, d, n, _, _, m) in enumerate(rows):
        design[i, levels.index((e, d))] = design[i, levels.index((e, n))] = 1
        design[i, len(levels) + (m["compound"] == "SOFT")] = 1
        design[i, len(levels) + 2 + (m["compound"] == "SOFT")] = m["tyre_life"]
    fit = np.linalg.lstsq(design, np.array([round(r[3]) / 1000 for r in rows]), rcond=None)[0]
    assert [got["HARD"], got["SOFT"]] == pytest.approx(fit[-2:].tolist(), abs=1e-8)
    moved = {r.compound: r.seconds_per_lap for r in laps.tyre_degradation(events, whole(stints_on_two_compounds(0.3, shift=4.0))).collect()}
    assert moved == pytest.approx(got, abs=1e-8)


def test_slopes_that_the_laps_do_not_determine_are_null(spark, events):
    rows = [(1, "A", n, 90_000 + 10 * n, n, {"compound": "SOFT", "tyre_life": float(n)}) for n in range(1, 9)]
    got = laps.tyre_degradation(events, lap_table(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(7, "SOFT", 8, None)]


def test_ratings_recover_a_known_order_and_every_step_gains():
    r = np.random.default_rng(1)
    strengths = np.linspace(2, -2, 8)
    orders = []
    for _ in range(150):
        who = r.permutation(8)[:6]
        place = (-(strengths[who] + r.gumbel(size=6))).argsort().argsort() + 1
        place[place == 6] = 99
        orders.append((who, place))
    ratings, path = strength.fit_ratings(orders, 8)
    assert (np.diff(path) > 0).all() and ratings.sum() == pytest.approx(0, abs=1e-9)
    assert (np.diff(ratings) < 0).all()

    def likelihood(v):
        total = -(v @ v) / 2
        for who, place in orders:
            for i, p in zip(who, place):
                total += v[i] - np.log(np.exp(v[who[place >= p]]).sum()) if p < 99 else 0
        return total

    assert likelihood(ratings) == pytest.approx(path[-1], abs=1e-9)
    for i in range(8):
        step = np.eye(8)[i] * 1e-4
        assert max(likelihood(ratings + step), likelihood(ratings - step)) < likelihood(ratings)


ENTRY = "series_id bigint, year int, race_name string, race_date timestamp_ntz, driver_abbreviation string, team_name string, finish_position int"


def test_level_finishes_and_earlier_races_only(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 2024, "r", day, "A", "t", 1), (1, 2024, "r", day, "B", "t", 1), (1, 2024, "s", dt.datetime(2025, 1, 1), "B", "t", 1),
            (1, 2024, "s", dt.datetime(2025, 1, 1), "A", "t", 2), (2, 2024, "r", day, "A", "t", 99), (2, 2024, "r", day, "B", "t", 99)]
    frame = spark.createDataFrame(rows, ENTRY)
    early = {(r.series_id, r.driver_abbreviation): (r.races, round(r.rating, 9)) for r in strength.driver_ratings(frame, dt.datetime(2025, 1, 1)).collect()}
    assert early == {(1, "A"): (1, 0), (1, "B"): (1, 0), (2, "A"): (1, 0), (2, "B"): (1, 0)}
    late = {(r.series_id, r.driver_abbreviation): r.rating for r in strength.driver_ratings(frame).collect()}
    assert late[1, "B"] == pytest.approx(-late[1, "A"]) and late[1, "B"] > 0


def test_effects_are_exact_without_noise_and_groups_stay_apart(spark):
    driver, team = {"A": 4, "B": 6, "C": 9, "X": 3, "Y": 7}, {"Red": -1, "Blue": 2, "Lone": 0}
    pairs = [("A", "Red"), ("A", "Red"), ("B", "Red"), ("B", "Blue"), ("C", "Blue"), ("X", "Lone"), ("Y", "Lone")]
    rows = [(1, 2024, str(i), None, d, t, driver[d] + team[t]) for i, (d, t) in enumerate(pairs)]
    rows += [(1, 2024, "z", None, "A", None, 1), (1, 2024, "z", None, "B", "Lone", 99)]
    got = {(r.kind, r.name): (r.group_name, r.entries, round(r.effect, 9)) for r in strength.driver_team_effects(spark.createDataFrame(rows, ENTRY)).collect()}
    mean = (3 * -1 + 2 * 2) / 5
    assert got == {("driver", "A"): ("A", 2, 4 + mean), ("driver", "B"): ("A", 2, 6 + mean), ("driver", "C"): ("A", 1, 9 + mean),
                   ("team", "Red"): ("A", 3, -1 - mean), ("team", "Blue"): ("A", 2, 2 - mean),
                   ("driver", "X"): ("X", 1, 3), ("driver", "Y"): ("X", 1, 7), ("team", "Lone"): ("X", 2, 0)}


def test_dates_in_several_layouts(spark, caplog):
    texts = {"2024-02-29": dt.datetime(2024, 2, 29), "\t2024-02-29T13:05:06 ": dt.datetime(2024, 2, 29, 13, 5, 6), "2024-02-29 13:05:06": dt.datetime(2024, 2, 29, 13, 5, 6),
             "2023-02-29": None, "2024-13-01": None, "2024-01-01 25:00:00": None, "": None, "now": None, "2024": None, None: None}
    with caplog.at_level("INFO"):
        rows = collect.race_dates(spark.createDataFrame([(t,) for t in texts], "date_text string")).collect()
    assert {r.date_text: r.race_date for r in rows} == texts
    assert all(r.unreadable == (r.date_text is not None and r.race_date is None) for r in rows)
    assert {r.race_day for r in rows} == {"2024-02-29", None} and "6 unreadable" in caplog.text


def test_title_chances_equal_exact_ones():
    even = strength.title_chances(np.array([10.0, 10.0, 0.0]), np.array([0.7, 0.0, 3.0]), 0, 1)
    assert even.tolist() == [0.5, 0.5, 0.0]
    # one race left: A wins the title by finishing ahead of B, 7 points behind, only in first place
    ratings = np.array([0.5, 0.0, 0.2])
    share = np.exp(ratings) / np.exp(ratings).sum()
    ahead = share[0] * (share[2] / (share[1] + share[2]))  # A first and B third: 25 to 15 points
    level = share[0] * (share[1] / (share[1] + share[2]))  # A first and B second: 7 points, level
    got = strength.title_chances(np.array([0.0, 7.0, -100.0]), ratings, 1, 2)
    assert got[0] == pytest.approx(ahead + level / 2, abs=0.015) and got.sum() == pytest.approx(1)
