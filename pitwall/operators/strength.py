"""How strong drivers and teams are, from finishing orders alone."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.collect import SENTINEL, completed_races
from pitwall.sources.schemas import RACE_KEY

DRIVER = "driver_abbreviation"


def fit_ratings(orders: list[tuple[np.ndarray, np.ndarray]], drivers: int, steps: int = 100) -> tuple[np.ndarray, list[float]]:
    """Ratings that make the finishing orders most likely, and the objective after each step.

    An order is the drivers of a race (numbers below ``drivers``) and their finishes; a
    finish of 99 is behind all others and not ranked itself. Each classified driver is taken to
    have won against everyone level or behind, with chances in proportion to the exponentials
    of the ratings; ratings themselves are held near 0 by half their squares. The objective
    has one maximum, which Newton's method finds.
    """
    stages = []
    for who, finish in orders:
        ranked = np.flatnonzero(finish < SENTINEL)
        stages.append((who, ranked, (finish[None, :] >= finish[ranked][:, None]).astype(float)))

    def measure(r: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, bend = -(r @ r) / 2, -r, -np.eye(drivers)
        slope = slope.copy()
        for who, ranked, behind in stages:
            chance = behind * np.exp(r[who] - r[who].max())
            total = chance.sum(1)
            value += (r[who][ranked] - r[who].max() - np.log(total)).sum()
            chance /= total[:, None]
            slope[who[ranked]] += 1
            slope[who] -= chance.sum(0)
            bend[np.ix_(who, who)] += chance.T @ chance - np.diag(chance.sum(0))
        return value, slope, bend

    ratings = np.zeros(drivers)
    value, slope, bend = measure(ratings)
    path = [value]
    for _ in range(steps):
        step = np.linalg.solve(-bend, slope)
        if np.abs(step).max(initial=0) < 1e-12:
            break
        share = 1.0
        while (new := measure(ratings + share * step))[0] < value and share > 1e-6:
            share /= 2
        if new[0] <= value:
            break
        ratings, (value, slope, bend) = ratings + share * step, new
        path.append(value)
    return ratings, path


def driver_ratings(entries: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``rating`` and number of ``races`` of every driver, per championship.

    ``as_of`` keeps only entries of races before that time. Only who finished ahead of whom
    counts, not by how much. The ratings of a championship add up to 0. See
    :func:`fit_ratings`. Spark packs each race into one row, and a task then fits one
    championship, whose races are as many as its seasons hold.
    """
    if as_of is not None:
        entries = entries.filter(F.col("race_date") < F.lit(as_of))
    races = entries.groupBy(*RACE_KEY).agg(F.collect_list(F.col(DRIVER)).alias("drivers"), F.collect_list("finish_position").alias("finishes"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in RACE_KEY])
        drivers = table.column("drivers").to_pylist()
        names, counts = np.unique([d for race in drivers for d in race], return_counts=True)
        orders = [(np.searchsorted(names, race), np.array(finish)) for race, finish in zip(drivers, table.column("finishes").to_pylist())]
        ratings, _ = fit_ratings(orders, len(names))
        return pa.table({"series_id": pa.array([table.column("series_id")[0].as_py()] * len(names), pa.int64()),
                         DRIVER: pa.array(names.tolist(), pa.string()), "races": counts, "rating": ratings})

    return races.groupBy("series_id").applyInArrow(fit, f"series_id bigint, {DRIVER} string, races bigint, rating double")


def linked_groups(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes is linked with, directly or through others."""
    least = np.arange(size)
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        if (least == before).all():
            return least


def driver_team_effects(entries: DataFrame) -> DataFrame:
    """What drivers and teams each contribute to the finishing position, per championship.

    The least-squares fit of finish = driver effect + team effect over classified entries.
    Drivers who changed teams tell the two apart; drivers and teams that no such change links
    form separate groups (``group_name`` is the first driver code), which cannot be compared.
    In each group the team effects, weighted by entries, average 0, so a driver's effect is the
    finish to expect in an average team; lower is better.

    Spark first adds up entries per driver and team, which is all that the fit needs.
    """
    pairs = entries.filter(F.col("team_name").isNotNull() & (F.col("finish_position") < SENTINEL)).groupBy("series_id", DRIVER, "team_name").agg(
        F.count("*").alias("entries"), F.avg("finish_position").alias("finish"))

    def fit(table: pa.Table) -> pa.Table:
        drivers, d = np.unique(np.array(table.column(DRIVER).to_pylist(), object), return_inverse=True)
        teams, t = np.unique(np.array(table.column("team_name").to_pylist(), object), return_inverse=True)
        n, finish = table.column("entries").to_numpy(), table.column("finish").to_numpy()
        t += len(drivers)
        size = len(drivers) + len(teams)
        rows = np.zeros((len(n), size))
        rows[np.arange(len(n)), d] = rows[np.arange(len(n)), t] = np.sqrt(n)
        effects = np.linalg.lstsq(rows, finish * np.sqrt(n), rcond=None)[0]
        held = np.bincount(d, n, size) + np.bincount(t, n, size)
        group = linked_groups(d, t, size)  # drivers come first, so a group's least node is its first driver
        own = np.bincount(group[t], n * effects[t], size) / np.maximum(np.bincount(group[t], n, size), 1)
        effects = effects + np.where(np.arange(size) < len(drivers), own[group], -own[group])
        return pa.table({"series_id": pa.array([table.column("series_id")[0].as_py()] * size, pa.int64()),
                         "kind": ["driver"] * len(drivers) + ["team"] * len(teams), "name": pa.array([*drivers, *teams], pa.string()),
                         "group_name": pa.array(drivers[group].tolist(), pa.string()), "entries": held.astype(np.int64), "effect": effects})

    return pairs.groupBy("series_id").applyInArrow(fit, "series_id bigint, kind string, name string, group_name string, entries bigint, effect double")


def teammate_duels(entries: DataFrame) -> DataFrame:
    """Who of two team-mates started and finished ahead and scored more, per season.

    Only races that both drove for the team count. A start from the pit lane or without a slot
    is behind every other, and so is an unclassified finish; level positions count for
    neither. ``driver_a`` is the alphabetically first.
    """
    slot = F.when(F.col("grid_position") == 0, SENTINEL).otherwise(F.col("grid_position"))
    crews = entries.filter(F.col("team_name").isNotNull()).groupBy(*RACE_KEY, "team_name").agg(F.sort_array(F.collect_list(F.struct(
        F.col(DRIVER).alias("driver"), slot.alias("grid"), F.col("finish_position").alias("finish"), F.coalesce("points_scored", F.lit(0.0)).alias("points")))).alias("crew"))
    # a team enters two or three cars in a race
    pairs = F.flatten(F.transform("crew", lambda a: F.transform(F.filter("crew", lambda b: b.driver > a.driver), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    duels = crews.select("series_id", "year", "team_name", F.explode(pairs).alias("pair")).select("series_id", "year", "team_name", "pair.a", "pair.b")
    ahead = lambda what: [F.count_if(F.col(f"a.{what}") < F.col(f"b.{what}")).alias(f"{what}_a"), F.count_if(F.col(f"b.{what}") < F.col(f"a.{what}")).alias(f"{what}_b")]
    return duels.groupBy("series_id", "year", "team_name", F.col("a.driver").alias("driver_a"), F.col("b.driver").alias("driver_b")).agg(
        F.count("*").alias("races"), *ahead("grid"), *ahead("finish"), F.sum("a.points").alias("points_a"), F.sum("b.points").alias("points_b"))


#: Points of the first ten places.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def title_chances(points: np.ndarray, ratings: np.ndarray, races: int, seed: int, seasons: int = 20_000) -> np.ndarray:
    """Share of drawn seasons that each driver wins; drivers level on points share one.

    Adding Gumbel noise to the ratings and sorting draws a race's places one after the other with
    chances in proportion to the exponentials of the ratings.
    """
    draw, wins = np.random.default_rng(seed), np.zeros(len(points))
    paid = min(len(POINTS), len(points))
    for start in range(0, seasons, 1000):
        some = min(1000, seasons - start)
        total = np.tile(points.astype(float), (some, 1))
        for _ in range(races):
            order = np.argsort(-(ratings + draw.gumbel(size=total.shape)), axis=1)[:, :paid]
            np.put_along_axis(total, order, np.take_along_axis(total, order, 1) + POINTS[:paid], 1)
        best = total >= total.max(1, keepdims=True) - 1e-9
        wins += (best / best.sum(1, keepdims=True)).sum(0)
    return wins / seasons


def title_odds(entries: DataFrame, events: DataFrame, year: int, as_of: dt.datetime) -> DataFrame:
    """Chance of every driver to win the championship, as seen at ``as_of`` in season ``year``.

    The field is who has raced that season; its points so far, the races left and the
    :func:`driver_ratings` of that time decide the seasons that are drawn (see
    :func:`title_chances`; the chance is exact to about 0.01).
    """
    now = F.lit(as_of)
    field = entries.filter((F.col("year") == year) & (F.col("race_date") < now)).groupBy("series_id", DRIVER).agg(
        F.sum(F.coalesce("points_scored", F.lit(0.0))).alias("season_points"))
    left = completed_races(events).filter((F.col("year") == year) & (F.col("session_date") >= now)).groupBy("series_id").agg(F.count("*").alias("races_left"))
    field = field.join(driver_ratings(entries, as_of).select("series_id", DRIVER, "rating"), ["series_id", DRIVER]).join(left, "series_id", "left")
    field = field.na.fill(0, ["races_left"])

    def chances(table: pa.Table) -> pa.Table:
        table = table.sort_by(DRIVER)
        numbers = {c: table.column(c).to_numpy() for c in ("season_points", "rating", "races_left", "series_id")}
        chance = title_chances(numbers["season_points"], numbers["rating"], int(numbers["races_left"][0]), int(numbers["series_id"][0]) % 2**32)
        return table.select(["series_id", DRIVER, "season_points", "races_left"]).append_column("title_probability", pa.array(chance))

    return field.groupBy("series_id").applyInArrow(chances, f"series_id bigint, {DRIVER} string, season_points double, races_left bigint, title_probability double")
