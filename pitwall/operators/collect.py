"""Collection: reduce results, laps and weather to one row per driver per race.

Every reduction here is a grouped aggregate with a map-side partial step, so a
driver or race holding a large share of the rows is combined inside each input
task before anything is shuffled. Laps, the largest feed, are reduced to one
row per driver per race before they meet any other table.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import KNOWN_COMPOUNDS, date_from_text, lap_seconds, podium_flag
from pitwall.sources.schemas import ENTRIES, ENTRIES_BASIC_COLUMNS, ENTRIES_COLUMNS

LOG = logging.getLogger(__name__)

# Finish and grid slot given to a car with no classified position.
SENTINEL = 99

# Columns that identify one stored lap; rows equal on them are delivery copies.
LAP_KEY = ["event_id", "driver", "lap_number"]

# Laps that one task sorts and groups; more laps make more tasks, not larger ones.
LAPS_PER_TASK = 250_000


def as_timestamp(value: str | dt.datetime | dt.date | None):
    """Normalise a cut-off date given as text, date or datetime."""
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def non_test_events(events: DataFrame) -> DataFrame:
    """Events that are not tests: format not 'testing' (a NULL format stays)
    and no 'test' anywhere in the name, in any letter case."""
    return events.filter(
        ~F.col("event_format").eqNullSafe("testing")
        & ~F.lower(F.col("event_name")).contains("test"))


def completed_races(events: DataFrame, as_of=None, date_col: str = "event_date") -> DataFrame:
    """Non-test events held by ``as_of``; events without a date stay.

    ``as_of=None`` applies no date test.
    """
    out = non_test_events(events)
    as_of = as_timestamp(as_of)
    if as_of is not None:
        out = out.filter(F.col(date_col).isNull() | (F.col(date_col) <= F.lit(as_of)))
    return out


def race_dates(df: DataFrame, text: str = "date_text") -> DataFrame:
    """Add the moment that a date text names (``race_date``), its day as text
    (``race_day``) and whether there is a text that names none (``unreadable``),
    and log how many do. See :func:`pitwall.functions.columns.date_from_text`."""
    df = df.withColumn("race_date", date_from_text(text))
    df = df.withColumns({"race_day": F.date_format("race_date", "yyyy-MM-dd"),
                         "unreadable": F.col(text).isNotNull() & F.col("race_date").isNull()})
    unreadable = df.filter("unreadable").count()
    LOG.log(logging.WARNING if unreadable else logging.INFO, "%d unreadable race dates", unreadable)
    return df


def valid_laps(laps: DataFrame) -> DataFrame:
    """Laps that have a time, with their duration in seconds. No other test is
    applied: pit, yellow-flag and red-flag laps stay."""
    return (laps.filter(F.col("lap_time_ms").isNotNull())
            .withColumn("lap_seconds", lap_seconds("lap_time_ms")))


def deal(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as leave each some ``LAPS_PER_TASK`` rows.

    The number of tasks follows the table, so the memory that one of them needs does not
    grow with it. ``count`` is the number of rows or an upper bound; unless given, they
    are counted.
    """
    count = rows.count() if count is None else count
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / LAPS_PER_TASK))
    return rows.repartition(tasks, *keys)


def distinct_laps(laps: DataFrame, count: int | None = None) -> DataFrame:
    """Count each stored lap once.

    Delivery copies are equal in every column, and rows equal on the lap key
    are copies, so a distinct over any projection that keeps the key drops
    exactly the copies. Laps are dealt by race and driver, which also serves
    the per-driver aggregates that follow: they cross one exchange in all. A
    driver's laps of one race are a few hundred rows, so no task is hot.
    ``count`` is as in :func:`deal`.
    """
    missing = [c for c in LAP_KEY if c not in laps.columns]
    if missing:
        raise ValueError(f"distinct_laps needs the lap key; missing {missing}")
    return deal(laps, "event_id", "driver", count=count).distinct()


def latest_result_deliveries(results: DataFrame,
                             key: tuple[str, ...] = ("event_id", "driver_number")) -> DataFrame:
    """Collapse repeated and corrected deliveries to the latest row per car.

    The latest row has the greatest ``delivered_at``, then the greatest
    ``batch_id``. A grouped ``max_by`` runs as a partial-plus-final aggregate,
    so repeated deliveries of one car are combined before the shuffle.
    """
    key = list(key)
    payload = [c for c in results.columns if c not in key]
    latest = (results.groupBy(*key)
              .agg(F.max_by(F.struct(*payload),
                            F.struct("delivered_at", "batch_id")).alias("_row")))
    return latest.select(*key, *[F.col("_row." + c).alias(c) for c in payload])


def clean_results(latest: DataFrame, sentinel: int | None = SENTINEL) -> DataFrame:
    """Drop rows without a driver code and give columns their entries names.

    A missing grid slot or finish becomes ``sentinel`` (``None`` keeps NULL);
    a grid slot of 0 (pit-lane start) stays 0. Points keep their NULLs.
    """
    def slot(c: str):
        value = F.col(c).cast("int")
        return value if sentinel is None else F.coalesce(value, F.lit(sentinel))

    return (latest.filter(F.col("abbreviation").isNotNull())
            .select("event_id",
                    F.col("abbreviation").alias("driver_abbreviation"),
                    "driver_number", "team_name",
                    slot("grid_position").alias("grid_position"),
                    slot("position").alias("finish_position"),
                    F.col("points").alias("points_scored")))


def podium_label(df: DataFrame, top: int = 3, finish: str = "finish_position") -> DataFrame:
    """Add ``on_podium``: 1 when the finish is within ``top``, else 0."""
    return df.withColumn("on_podium", podium_flag(finish, top))


def entry_results(results: DataFrame, sentinel: int | None = SENTINEL) -> DataFrame:
    """Results as they enter the entries table: per race and driver code the
    latest delivery, rows without a code dropped, sentinels in place."""
    coded = results.filter(F.col("abbreviation").isNotNull())
    latest = latest_result_deliveries(coded, key=("event_id", "abbreviation"))
    return clean_results(latest, sentinel)


def lap_summary(laps: DataFrame) -> DataFrame:
    """Per race and driver, statistics over timed laps, each counted once.

    One aggregate computes the lap-time statistics, the five compound counts,
    the pit stops and the first speed trap; queries that need a subset select
    it and Spark prunes the unused aggregates.
    """
    timed = distinct_laps(
        laps.select("event_id", "driver", "lap_number", "lap_time_ms",
                    "compound", "pit_in_ms", "speed_i1")
        .filter(F.col("lap_time_ms").isNotNull()))
    ms = F.col("lap_time_ms")
    stats = timed.groupBy("event_id", "driver").agg(
        (F.avg(ms) / 1000.0).alias("avg_lap_time"),
        (F.min(ms) / 1000.0).alias("fastest_lap_time"),
        (F.max(ms) / 1000.0).alias("slowest_lap_time"),
        (F.stddev_samp(ms) / 1000.0).alias("lap_time_std"),
        F.count(F.lit(1)).alias("total_laps_completed"),
        F.count("pit_in_ms").alias("num_pit_stops"),
        *[F.count_if(F.col("compound") == name).alias(column)
          for name, column in KNOWN_COMPOUNDS.items()],
        F.avg("speed_i1").alias("avg_speed"),
        F.max("speed_i1").alias("max_speed"),
    )
    return (stats
            .withColumn("lap_time_variance",
                        F.when(F.col("avg_lap_time") <= 0, F.lit(0.0))
                        .otherwise(F.try_divide(F.col("lap_time_std"), F.col("avg_lap_time"))))
            .withColumn("lap_time_range", F.col("slowest_lap_time") - F.col("fastest_lap_time")))


def weather_summary(weather: DataFrame) -> DataFrame:
    """Per event: mean air temperature and humidity over non-NULL samples, and
    whether any sample reported rain."""
    return weather.groupBy("event_id").agg(
        F.avg("air_temp").alias("avg_air_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.coalesce(F.bool_or("rainfall"), F.lit(False)).alias("rainfall"),
    )


def compound_pace(laps: DataFrame) -> DataFrame:
    """Per race, driver and compound: timed-lap count and mean lap time in
    seconds. Laps without a compound are left out; a compound run only on
    untimed laps stays with count 0."""
    laps = distinct_laps(laps.select(*LAP_KEY, "lap_time_ms", "compound")
                         .filter(F.col("compound").isNotNull()))
    return laps.groupBy("event_id", "driver", "compound").agg(
        F.count("lap_time_ms").alias("timed_laps"),
        (F.avg("lap_time_ms") / 1000.0).alias("mean_lap_seconds"),
    )


def join_lap_summary(results: DataFrame, summary: DataFrame) -> DataFrame:
    """Inner join of cleaned results with per-driver lap statistics: a driver
    without a timed lap gets no row, and laps without a result are ignored."""
    return results.join(
        summary.withColumnRenamed("driver", "driver_abbreviation"),
        on=["event_id", "driver_abbreviation"], how="inner")


def race_context(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Per event: race key, date, circuit, country and weather. An event
    without weather samples gets NULL means and no rain."""
    ctx = events.select(
        "event_id", "series_id", "year", F.col("event_name").alias("race_name"),
        F.col("session_date").alias("race_date"),
        F.col("location").alias("circuit_name"), "country")
    return (ctx.join(weather_summary(weather), on="event_id", how="left")
            .withColumn("rainfall", F.coalesce(F.col("rainfall"), F.lit(False))))


def attach_race_context(df: DataFrame, context: DataFrame) -> DataFrame:
    """Copy race key, date, circuit, country and weather onto each row by
    ``event_id`` (inner: rows of events outside ``context`` drop out)."""
    return df.join(context, on="event_id", how="inner")


def assemble_entries(events: DataFrame, results: DataFrame, laps: DataFrame,
                     weather: DataFrame, as_of=None, layout: str = "full") -> DataFrame:
    """Raw feeds to the entries table: one row per driver per race.

    Plan: laps are reduced per race and driver, results to the latest delivery
    per driver code, weather per event; the reduced sides then meet in joins
    whose inputs are all at race or entry grain. ``layout='basic'`` gives the
    first collector's 22-column table without sentinels.
    """
    if layout not in ("full", "basic"):
        raise ValueError(f"layout must be 'full' or 'basic', not {layout!r}")
    sentinel = SENTINEL if layout == "full" else None
    races = completed_races(events, as_of, date_col="session_date")
    per_driver = join_lap_summary(entry_results(results, sentinel), lap_summary(laps))
    entries = attach_race_context(per_driver, race_context(races, weather))
    entries = podium_label(entries)
    columns = ENTRIES_COLUMNS if layout == "full" else ENTRIES_BASIC_COLUMNS
    types = {f.name: f.dataType for f in ENTRIES.fields}
    return entries.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def winner_laps(results: DataFrame, laps: DataFrame, n: int | None = None) -> DataFrame:
    """Laps of each race's winner, each lap once, optionally only laps 1..n.

    The winner is the classified car with the lowest finish, ties to the lowest
    driver code; a race without a classified car has no winner and no rows.
    """
    classified = entry_results(results, sentinel=None).filter(F.col("finish_position").isNotNull())
    winners = classified.groupBy("event_id").agg(
        F.min_by("driver_abbreviation",
                 F.struct("finish_position", "driver_abbreviation")).alias("driver"))
    picked = laps.select(*LAP_KEY, "lap_time_ms", "compound")
    if n is not None:
        picked = picked.filter(F.col("lap_number") <= n)
    return distinct_laps(picked.join(winners, on=["event_id", "driver"], how="left_semi"), count=picked.count())


def top_results(latest: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows of each race by position (unclassified last), then
    driver code; the car number settles any remaining tie."""
    order = Window.partitionBy("event_id").orderBy(
        F.col("position").asc_nulls_last(), F.col("abbreviation").asc_nulls_last(),
        F.col("driver_number").asc_nulls_last())
    return (latest.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("event_id", F.col("rank").cast("int").alias("rank"), "position",
                    "driver_number", "abbreviation", "team_name", "points"))
