"""What single laps tell: the weather they ran in, the order on track, how long tyres last and how
they wear, and the laps at which a driver's pace shifts.

Laps cross one exchange, by race. A race has some thousand laps however many races there are, so
windows and grouped fits over one race stay small, also for a driver entered everywhere. More
races make more tasks, each with about as many laps as before.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import KNOWN_COMPOUNDS, wall_clock_micros
from pitwall.operators.collect import LAP_KEY, SENTINEL, completed_races, deal
from pitwall.sources.schemas import RACE_KEY

#: A lap within this share (in hundredths) of the driver's fastest in the race counts as run at full pace.
FULL_PACE = 107

#: Laps of several drives that are divided into phases at once: a usual race, and little memory however uneven the drives.
LAPS_TOGETHER = 16_384


def race_laps(laps: DataFrame, *columns: str, events: DataFrame | None = None) -> DataFrame:
    """Each lap once, dealt by race, with ``columns``; with ``events``, only laps of races that
    are not tests."""
    count = laps.count()
    if events is not None:
        laps = laps.join(completed_races(events).select("event_id"), on="event_id", how="left_semi")
    return deal(laps.select(*LAP_KEY, *columns), "event_id", count=count).distinct()


def weather_at_lap(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """For every lap the latest weather sample taken when it began or before.

    A NULL in that sample stays NULL. A lap before the first sample, or in a
    race without any, has no weather. Laps and samples of a race are laid out on one
    time line, so no lap is compared with more than the sample before it.
    """
    values = ["sample_time", "air_temp", "track_temp", "humidity", "rainfall"]
    line = laps.select(*LAP_KEY, F.col("lap_start_time").alias("_at")).unionByName(
        weather.select("event_id", F.col("sample_time").alias("_at"), F.struct(*values).alias("_sample")), allowMissingColumns=True)
    # at equal times the sample comes first
    order = Window.partitionBy("event_id").orderBy(F.col("_at").asc_nulls_first(), F.col("_sample").isNull(), "_sample")
    line = deal(line, "event_id").withColumn("_sample", F.last("_sample", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return line.filter(F.col("lap_number").isNotNull()).select(*LAP_KEY, *[F.col(f"_sample.{v}").alias(v) for v in values]).distinct()


def gaps_by_lap(events: DataFrame, laps: DataFrame) -> DataFrame:
    """Position, gaps in seconds and overtakes of every driver on every lap of a race.

    A lap ends its time after its start, and an untimed one when the driver's next
    lap starts; laps without an end have no row. Drivers are compared on the same lap
    number. ``overtakes`` counts those who were ahead on the lap before and are
    behind now.
    """
    laps = race_laps(laps, "lap_time_ms", "lap_start_time", events=events)
    driver = Window.partitionBy("event_id", "driver").orderBy("lap_number")
    start = wall_clock_micros("lap_start_time")
    following = F.lead("lap_number").over(driver) == F.col("lap_number") + 1
    laps = laps.withColumn("_end", F.coalesce(start + F.col("lap_time_ms") * 1000, F.when(following, F.lead(start).over(driver))))
    lap = Window.partitionBy("event_id", "lap_number")
    order = lap.orderBy("_end", "driver")
    laps = laps.filter(F.col("_end").isNotNull()).withColumns({
        "race_position": F.row_number().over(order),
        "gap_to_leader": (F.col("_end") - F.min("_end").over(lap)) / 1e6,
        "gap_ahead": (F.col("_end") - F.lag("_end").over(order)) / 1e6,
    })
    before = F.when(F.lag("lap_number").over(driver) == F.col("lap_number") - 1, F.lag("race_position").over(driver))
    laps = laps.withColumn("_before", before)
    # one car per element: as many as start a race
    cars = F.collect_list(F.when(F.col("_before").isNotNull(), F.struct("_before", "race_position"))).over(lap)
    passed = F.filter(cars, lambda c: (c["_before"] < F.col("_before")) & (c["race_position"] > F.col("race_position")))
    return laps.select(*LAP_KEY, "race_position", "gap_to_leader", "gap_ahead",
                       F.when(F.col("_before").isNull(), 0).otherwise(F.size(passed)).cast("bigint").alias("overtakes"))


def main_compound() -> Column:
    """Aggregate of a stint's laps: the known compound on most of them (``name``, of equally
    frequent ones the alphabetically first) and on how many (``laps``)."""
    counts = [F.struct(F.count_if(F.col("compound") == name).alias("laps"), F.lit(-place).alias("place"), F.lit(name).alias("name"))
              for place, name in enumerate(sorted(KNOWN_COMPOUNDS))]
    return F.greatest(*counts)


def stint_survival(events: DataFrame, laps: DataFrame) -> DataFrame:
    """Chance that a stint outlasts a number of laps, per championship and compound.

    Stints that the flag or a retirement cut short count as at risk up to their length
    (the product-limit estimate). A stint takes the compound of most of its laps; one
    without a known compound is left out.
    """
    laps = race_laps(laps, "stint", "compound", "pit_in_ms", events=events)
    stints = laps.groupBy("event_id", "driver", "stint").agg(
        F.count("*").alias("stint_laps"), (F.count("pit_in_ms") > 0).alias("_stopped"), main_compound().alias("_most"))
    stints = stints.filter("_most.laps > 0").join(events.select("event_id", "series_id"), "event_id")
    lengths = stints.groupBy("series_id", F.col("_most.name").alias("compound"), "stint_laps").agg(
        F.count("*").alias("_stints"), F.count_if("_stopped").alias("ended"))
    length = Window.partitionBy("series_id", "compound").orderBy("stint_laps")
    at_risk = F.sum("_stints").over(length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    lengths = lengths.withColumn("at_risk", at_risk).withColumn(
        "survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(length.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return lengths.filter("ended > 0").select("series_id", "compound", "stint_laps", "at_risk", "ended", "survival")


def race_strategies(entries: DataFrame, events: DataFrame, laps: DataFrame) -> DataFrame:
    """Tyre strategy, time lost in stops and places gained of every entry.

    ``strategy`` joins the compounds of the stints in order, each that of most of its laps
    (of equally frequent ones the alphabetically first) or UNKNOWN. A stop costs what its lap and
    the next took beyond two ordinary laps, an ordinary lap being the driver's median of
    timed laps that neither end nor follow a stop.
    """
    laps = race_laps(laps, "lap_time_ms", "stint", "compound", "pit_in_ms", events=events)
    driver = Window.partitionBy("event_id", "driver").orderBy("lap_number")
    stop = F.col("pit_in_ms").isNotNull()
    beside = lambda c, step: F.when(F.lead("lap_number", step).over(driver) == F.col("lap_number") + step, F.lead(c, step).over(driver))
    laps = laps.withColumns({"_next": beside("lap_time_ms", 1), "_after": beside("pit_in_ms", -1).isNotNull()})
    measured = stop & F.col("lap_time_ms").isNotNull() & F.col("_next").isNotNull()
    stints = laps.groupBy("event_id", "driver", "stint").agg(
        main_compound().alias("_most"), F.count_if(stop).alias("stops"), F.count_if(measured).alias("measured"),
        F.sum(F.when(measured, F.col("lap_time_ms") + F.col("_next"))).alias("lost"),
        F.collect_list(F.when(~stop & ~F.col("_after"), F.col("lap_time_ms"))).alias("ordinary"))
    compound = F.when(F.col("_most.laps") > 0, F.col("_most.name")).otherwise("UNKNOWN")
    drives = stints.groupBy("event_id", "driver").agg(
        F.sort_array(F.collect_list(F.struct("stint", compound.alias("compound")))).alias("stints"),
        F.sum("stops").alias("stops"), F.sum("measured").alias("measured"), F.sum("lost").alias("lost"),
        F.sort_array(F.flatten(F.collect_list("ordinary"))).alias("ordinary"))
    n = F.size("ordinary")
    middle = lambda place: F.try_element_at("ordinary", place.cast("int"))
    twice_median = middle(F.floor((n + 1) / 2)) + middle(F.floor(n / 2) + 1)
    # only the results of a drive go on to the joins, not its lap times
    drives = drives.select(
        "event_id", "driver", F.array_join("stints.compound", "-").alias("strategy"), "stops",
        F.when(F.col("measured") > 0, (F.col("lost") - F.col("measured") * F.when(n > 0, twice_median)) / 1000.0).alias("stop_loss_seconds"))
    drives = drives.join(events.select("event_id", "series_id", "year", F.col("event_name").alias("race_name")), "event_id")
    gained = F.when((F.col("grid_position") != 0) & (F.col("grid_position") != SENTINEL) & (F.col("finish_position") != SENTINEL),
                    F.col("grid_position") - F.col("finish_position"))
    return entries.join(drives.withColumnRenamed("driver", "driver_abbreviation"), [*RACE_KEY, "driver_abbreviation"], "left").select(
        *RACE_KEY, "driver_abbreviation", "strategy", "stops", "stop_loss_seconds", gained.alias("places_gained"), "finish_position")


def strategy_summary(strategies: DataFrame) -> DataFrame:
    """Per race and strategy: drivers, and the mean and best finish of those classified."""
    finish = F.nullif("finish_position", F.lit(SENTINEL))
    return strategies.groupBy(*RACE_KEY, "strategy").agg(
        F.count("*").alias("drivers"), F.avg(finish).alias("mean_finish"), F.min(finish).alias("best_finish"))


def steady_phases(times: np.ndarray, penalty: float, drives: Sequence[int] = (0,)) -> list[int]:
    """Starts of the phases that minimise the squared differences from each phase's mean plus
    ``penalty`` per phase. Of equal totals, the fewest phases and then the earliest boundaries.

    ``times`` are whole numbers, the laps of one drive or of several in a row, which start at
    ``drives``; no phase reaches from one into the next. Sums are exact, and totals that differ
    by less than their rounding count as equal.
    """
    firsts = np.asarray(drives)
    laps = np.diff(firsts, append=len(times))
    middle = [np.partition(drive, len(drive) // 2)[len(drive) // 2] for drive in np.split(times, firsts[1:])]
    times = times - np.repeat(middle, laps)
    following = np.zeros(len(times), int)  # where a phase that starts at a lap ends
    waiting = np.argsort(-laps, kind="stable")
    while len(waiting):  # some drives at a time, the longest first
        together, waiting = np.split(waiting, [max(1, LAPS_TOGETHER // laps[waiting[0]])])
        divide(times, penalty, (firsts + laps)[together], laps[together], following)
    starts, following = [0], following.tolist()
    while following[starts[-1]] < len(times):
        starts.append(following[starts[-1]])
    return starts


def divide(times: np.ndarray, penalty: float, ends: np.ndarray, laps: np.ndarray, following: np.ndarray) -> None:
    """Set ``following`` for the drives that have ``laps`` laps up to ``ends``, the longest first.

    Each drive is a row and all end in the last column. What a row has before the start of a
    shorter drive is never looked at.
    """
    n = laps[0]
    at = ends[:, None] - np.arange(n, -1, -1)
    rows, lengths = np.arange(len(laps)), np.arange(1, n + 1)
    sums, squares = (np.pad(v.cumsum(1), ((0, 0), (1, 0))) for v in (times[at[:, :-1]], times[at[:, :-1]] ** 2))
    best, count, length = np.zeros(at.shape), np.zeros(at.shape, int), np.zeros(at.shape, int)
    running = np.searchsorted(-laps, np.arange(n) - n, side="right").tolist()  # drives that have a lap in each column
    for i in range(n - 1, -1, -1):  # the best division of the laps from i on
        k = running[i]
        total = squares[:k, i + 1:] - squares[:k, i, None] - (sums[:k, i + 1:] - sums[:k, i, None]) ** 2 / lengths[:n - i] + penalty + best[:k, i + 1:]
        level = total <= total.min(1, keepdims=True) * (1 + 1e-13) + 1e-3
        phases = np.where(level, count[:k, i + 1:], n)
        j = phases.argmin(1)
        best[:k, i], count[:k, i], length[:k, i] = total[rows[:k], j], 1 + phases[rows[:k], j], 1 + j
    there = length > 0
    following[at[there]] = (at + length)[there]


def pace_changes(laps: DataFrame, penalty: float = 25.0) -> DataFrame:
    """Phases of steady pace of each driver in each race, over timed laps in order.

    ``penalty`` (seconds squared) is what a further phase must save in squared
    differences. Pit, yellow-flag and red-flag laps stay in.
    """
    timed = race_laps(laps.filter(F.col("lap_time_ms").isNotNull()), "lap_time_ms")

    def phases(table: pa.Table) -> pa.Table:
        """Phases of every driver of one race."""
        table = table.sort_by([("driver", "ascending"), ("lap_number", "ascending")])
        drivers, numbers, times = (table.column(c).to_numpy() for c in ("driver", "lap_number", "lap_time_ms"))
        drives = np.flatnonzero(np.append(True, drivers[1:] != drivers[:-1]))
        starts = np.array(steady_phases(times, penalty * 1e6, drives))
        laps = np.diff(starts, append=len(times))
        means = np.add.reduceat(times, starts) / laps / 1000
        opening = np.searchsorted(starts, drives)  # each driver's first phase
        place = np.arange(len(starts)) - np.repeat(opening, np.diff(opening, append=len(starts)))
        return pa.table({
            "event_id": table.column("event_id").take(starts), "driver": table.column("driver").take(starts), "phase": pa.array(place + 1, pa.int32()),
            "first_lap": pa.array(numbers[starts], pa.int32()), "last_lap": pa.array(numbers[starts + laps - 1], pa.int32()), "laps": laps,
            "mean_lap_seconds": means, "change_seconds": pa.array(np.diff(means, prepend=0), mask=place == 0)})

    return timed.groupBy("event_id").applyInArrow(phases, (
        "event_id bigint, driver string, phase int, first_lap int, last_lap int, laps bigint, mean_lap_seconds double, change_seconds double"))


def tyre_degradation(events: DataFrame, laps: DataFrame) -> DataFrame:
    """Seconds that each compound loses per lap of tyre life, per championship.

    One least-squares fit over all laps at full pace: a lap's time is a level of the
    driver in the race, a level of the lap number in the race (fuel, track, weather), a
    level of the compound, and the compound's slope times the tyre's age. The first two
    levels belong to one race each, so every race is freed of them by itself; what is
    left are sums of products of ten columns, which Spark adds up per championship.
    ``seconds_per_lap`` is NULL where the laps do not determine it.
    """
    names = sorted(KNOWN_COMPOUNDS)
    usable = laps.filter(F.col("is_accurate") & F.col("lap_time_ms").isNotNull() & F.col("tyre_life").isNotNull() & F.col("compound").isin(names))
    usable = race_laps(usable, "lap_time_ms", "tyre_life", "compound", events=events)
    fastest = F.min("lap_time_ms").over(Window.partitionBy("event_id", "driver"))
    kept = usable.withColumn("_fastest", fastest).filter(F.col("lap_time_ms") * 100 <= F.col("_fastest") * FULL_PACE)
    k = len(names)

    def products(table: pa.Table) -> pa.Table:
        """Sums over one race: laps per compound, squares of each column as it came, and products of the columns freed of both levels."""
        compound = np.searchsorted(names, table.column("compound").to_pylist())
        seconds, age = table.column("lap_time_ms").to_numpy() / 1000.0, table.column("tyre_life").to_numpy()
        own = np.eye(k)[compound]
        columns = np.column_stack([own, own * age[:, None], seconds - seconds.mean()])
        groups = [np.unique(table.column(c).to_pylist(), return_inverse=True)[1] for c in ("driver", "lap_number")]
        levels = np.hstack([np.eye(g.max() + 1)[g] for g in groups])
        axes, sizes, _ = np.linalg.svd(levels, full_matrices=False)
        axes = axes[:, sizes > 1e-9 * sizes[0]]
        left = columns - axes @ (axes.T @ columns)
        values = np.concatenate([own.sum(0), (columns**2).sum(0), (left.T @ left).ravel()])
        return pa.table({"event_id": table.column("event_id")[:1], "sums": pa.array([values.tolist()])})

    def slopes(table: pa.Table) -> pa.Table:
        """The fit of one championship."""
        sums = table.sort_by("at").column("total").to_numpy()
        counts, squares, left = sums[:k], sums[k:3 * k], sums[3 * k + 1:].reshape(2 * k + 1, 2 * k + 1)
        scale = np.sqrt(np.where(squares > 0, squares, 1))
        values, axes = np.linalg.eigh(left[:-1, :-1] / np.outer(scale, scale))
        known = values > 1e-9
        fit = axes[:, known] @ ((axes[:, known].T @ (left[:-1, -1] / scale)) / values[known]) / scale
        # a slope is determined if no change that leaves all times as they are involves it
        free = (axes[:, ~known] ** 2).sum(1) > 1e-9
        there = [i for i in range(k) if counts[i]]
        return pa.table({"series_id": pa.array([table.column("series_id")[0].as_py()] * len(there), pa.int64()), "compound": [names[i] for i in there],
                         "laps": pa.array([round(counts[i]) for i in there], pa.int64()),
                         "seconds_per_lap": pa.array([None if free[k + i] else float(fit[k + i]) for i in there], pa.float64())})

    sums = kept.groupBy("event_id").applyInArrow(products, "event_id bigint, sums array<double>").join(events.select("event_id", "series_id"), "event_id")
    totals = sums.select("series_id", F.posexplode("sums").alias("at", "value")).groupBy("series_id", "at").agg(F.sum("value").alias("total"))
    return totals.groupBy("series_id").applyInArrow(slopes, "series_id bigint, compound string, laps bigint, seconds_per_lap double")
