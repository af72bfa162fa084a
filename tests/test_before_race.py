"""Features known before each race, against a direct computation per entry, and what is built on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pitwall.plans import features as jobs
from pitwall.plans.collection import entries_once

CHECKED = ["recent_podiums_5", "recent_points_avg_3", "recent_finish_avg_5", "is_hot_streak", "performance_trend",
           "team_recent_podiums_5", "team_avg_finish_5", "season_points_cumulative", "championship_position",
           "points_gap_to_leader", "circuit_historical_podiums", "circuit_historical_avg_finish", "circuit_experience",
           "pit_stop_efficiency", "driver_historical_podium_rate", "team_historical_podium_rate", "circuit_difficulty"]


def direct(entries: pd.DataFrame) -> pd.DataFrame:
    """The checked features of every entry, each from a filter over all entries."""
    rows = entries.sort_values(["race_date", "race_name", "driver_abbreviation"])

    def points_before(e):
        own = rows[(rows.series_id == e.series_id) & (rows.race_date < e.race_date) & (rows.year == e.year)
                   & (rows.driver_abbreviation == e.driver_abbreviation)]
        return own.points_scored.sum()

    points = entries.apply(points_before, axis=1)
    out = []
    for i, e in entries.iterrows():
        past = rows[(rows.series_id == e.series_id) & (rows.race_date < e.race_date)]
        driver, team = past[past.driver_abbreviation == e.driver_abbreviation], past[past.team_name == e.team_name]
        at, visits = past[past.circuit_name == e.circuit_name], driver[driver.circuit_name == e.circuit_name]
        rivals = points[(entries.series_id == e.series_id) & (entries.year == e.year) & (entries.race_name == e.race_name)]
        last = driver.points_scored.tail(5)
        trend = np.polyfit(range(len(last)), last, 1)[0] if len(last) > 1 and last.notna().all() else 0.0
        out.append((
            driver.on_podium.tail(5).sum(), driver.points_scored.tail(3).mean(), driver.finish_position.tail(5).mean(),
            int(driver.on_podium.tail(3).sum() >= 2), trend, team.on_podium.tail(5).sum(), team.finish_position.tail(5).mean(),
            points[i], (rivals > points[i]).sum() + 1, rivals.max() - points[i], visits.on_podium.sum(),
            visits.finish_position.mean() if len(visits) else 10.0, len(visits),
            1 / (driver.num_pit_stops.iloc[-1] + 1) if len(driver) else np.nan,
            driver.on_podium.mean(), team.on_podium.mean(), at.finish_position.std()))
    return pd.DataFrame(out, columns=CHECKED)


def test_constant_fill_leaves_other_gaps(spark, odd):
    got = jobs.fill_constants(spark, odd).toPandas()
    assert len(got) == entries_once(spark, odd).count()
    filled = ["performance_trend", "qualifying_trend", "circuit_historical_podiums", "circuit_historical_avg_finish"]
    assert got[filled].notna().all().all()
    assert got.avg_speed.isna().sum() == entries_once(spark, odd).where("avg_speed IS NULL").count()
