"""Audit and report operators over the entries table and the calendar.

Everything is keyed by the championship (``series_id``), so one report covers
any number of championships and every top-n is per championship.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.collect import as_timestamp, non_test_events
from pitwall.operators.ordering import global_row_number
from pitwall.sources.schemas import ENTRIES_COLUMNS, RACE_KEY

SCOPE = ["series_id"]
DRIVER = "driver_abbreviation"
FIELD_SIZE = 20


def season_slice(entries: DataFrame, year: int) -> DataFrame:
    """Entries of one season."""
    return entries.filter(F.col("year") == year)


def season_summary(entries: DataFrame) -> DataFrame:
    """Per championship and season: distinct races, entries and podiums."""
    return entries.groupBy(*SCOPE, "year").agg(
        F.count_distinct("race_name").alias("races"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("on_podium") == 1).alias("podiums"),
    )


def completeness(entries: DataFrame, years: Iterable[int] = range(2021, 2026),
                 field_size: int = FIELD_SIZE) -> DataFrame:
    """Per championship present in ``entries`` and listed season: races,
    expected entries at ``field_size`` per race, entries and the collected
    share in percent (0 when nothing was expected; may exceed 100)."""
    years = [int(y) for y in years]
    grid = (entries.select(*SCOPE).distinct()
            .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years]))))
    summary = season_summary(entries)
    out = grid.join(summary, on=[*SCOPE, "year"], how="left")
    races = F.coalesce(F.col("races"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    expected = races * field_size
    return out.select(
        *SCOPE, F.col("year").cast("int").alias("year"), races.alias("races"),
        expected.cast("bigint").alias("expected"), n.alias("entries"),
        F.coalesce(F.try_divide(n.cast("double"), expected.cast("double")) * 100.0,
                   F.lit(0.0)).alias("completeness_pct"))


def dataset_profile(entries: DataFrame, columns: int | None = None) -> DataFrame:
    """One-row profile: rows, columns, podium and other rows, sorted years,
    distinct race names across seasons, distinct races and distinct drivers."""
    ncols = columns if columns is not None else len(ENTRIES_COLUMNS) - len(SCOPE)
    return entries.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(ncols).cast("int").alias("columns"),
        F.count_if(F.col("on_podium") == 1).alias("podium_rows"),
        F.count_if(~(F.col("on_podium") == 1) | F.col("on_podium").isNull()).alias("other_rows"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_distinct("race_name").alias("race_names"),
        F.count_distinct(*SCOPE, "year", "race_name").alias("races"),
        F.count_distinct(DRIVER).alias("drivers"),
    )


def race_calendar(entries: DataFrame, year: int) -> DataFrame:
    """Each race of a season with its date and entry count, numbered per
    championship in date order."""
    races = (season_slice(entries, year).groupBy(*SCOPE, "year", "race_name")
             .agg(F.min("race_date").alias("race_date"), F.count(F.lit(1)).alias("entries")))
    order = Window.partitionBy(*SCOPE).orderBy(F.col("race_date").asc_nulls_last(), "race_name")
    return races.withColumn("race_number", F.row_number().over(order).cast("int"))


def wins_by_driver(entries: DataFrame, year: int, n: int | None = None) -> DataFrame:
    """Wins per driver in a season, most first; winless drivers are absent."""
    wins = (season_slice(entries, year).filter(F.col("finish_position") == 1)
            .groupBy(*SCOPE, DRIVER).agg(F.count(F.lit(1)).alias("wins")))
    order = Window.partitionBy(*SCOPE).orderBy(F.col("wins").desc(), F.col(DRIVER))
    ranked = wins.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked if n is None else ranked.filter(F.col("rank") <= n)


def race_winners(entries: DataFrame, year: int) -> DataFrame:
    """The season calendar with the winning driver of each race, or 'N/A'."""
    winners = (season_slice(entries, year).filter(F.col("finish_position") == 1)
               .groupBy(*RACE_KEY).agg(F.min(DRIVER).alias("winner")))
    return (race_calendar(entries, year).join(winners, on=RACE_KEY, how="left")
            .select(*RACE_KEY, "race_number", "race_date",
                    F.coalesce(F.col("winner"), F.lit("N/A")).alias("winner")))


def recent_races(entries: DataFrame, year: int, n: int = 5) -> DataFrame:
    """Per championship, the ``n`` latest races of a season with winners."""
    order = Window.partitionBy(*SCOPE).orderBy(F.col("race_date").desc_nulls_last(),
                                               F.col("race_name").desc())
    return (race_winners(entries, year).withColumn("_k", F.row_number().over(order))
            .filter(F.col("_k") <= n).select(*SCOPE, "race_name", "race_date", "winner"))


def race_podium(entries: DataFrame, race: DataFrame) -> DataFrame:
    """Podium rows of the races in ``race`` (rows of the race key), in
    finishing order."""
    return (entries.join(race.select(*RACE_KEY), on=RACE_KEY, how="left_semi")
            .filter(F.col("on_podium") == 1)
            .select(DRIVER, "team_name", "finish_position", "points_scored")
            .orderBy("finish_position", DRIVER))


def latest_race(entries: DataFrame) -> DataFrame:
    """The race key of the most recent race of the lowest-numbered
    championship, as a one-row table."""
    first = entries.agg(F.min("series_id").alias("series_id"))
    races = entries.join(first, on="series_id", how="left_semi")
    return races.agg(F.max_by(F.struct(*RACE_KEY),
                              F.struct("race_date", "race_name")).alias("r")).select("r.*")


def canonical_order(entries: DataFrame, n: int | None = None) -> DataFrame:
    """Entries numbered along (series, year, date, race, driver); with ``n``
    only rows 1..n. The numbering runs over range buckets, not one task."""
    order = [F.col("series_id").asc(), F.col("year").asc(), F.col("race_date").asc_nulls_last(),
             F.col("race_name").asc(), F.col(DRIVER).asc()]
    if n is not None:
        head = entries.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return head.select(F.row_number().over(w).cast("bigint").alias("row_number"),
                           "series_id", "year", "race_name", DRIVER)
    numbered = global_row_number(entries.select("series_id", "year", "race_date", "race_name", DRIVER),
                                 order)
    return numbered.select(F.col("row_number").cast("bigint"), "series_id", "year", "race_name", DRIVER)


def schedule_progress(events: DataFrame, as_of="2025-10-20", n: int = 3) -> DataFrame:
    """Per championship and season: events (tests included), events held
    strictly before ``as_of`` (undated ones are not held) and the names of the
    last ``n`` held, oldest first, joined with ', '."""
    cutoff = as_timestamp(as_of)
    held = F.col("event_date") < F.lit(cutoff)
    counts = events.groupBy(*SCOPE, "year").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(held).alias("held"))
    order = Window.partitionBy(*SCOPE, "year").orderBy(F.col("event_date").desc(),
                                                       F.col("event_name").desc())
    last = (events.filter(held).withColumn("_k", F.row_number().over(order))
            .filter(F.col("_k") <= n)
            .groupBy(*SCOPE, "year")
            .agg(F.sort_array(F.collect_list(F.struct("event_date", "event_name"))).alias("_l")))
    names = F.array_join(F.transform("_l", lambda s: s["event_name"]), ", ")
    return (counts.join(last, on=[*SCOPE, "year"], how="left")
            .select(*SCOPE, "year", "events", "held", names.alias("last_held")))


def active_drivers(entries: DataFrame, year: int) -> DataFrame:
    """Distinct drivers with any entry in a season."""
    return season_slice(entries, year).select(*SCOPE, DRIVER).distinct()


def required_race_keys(required: DataFrame) -> DataFrame:
    """Distinct race keys of a required-races list."""
    return required.select(*RACE_KEY).distinct()


def race_presence(entries: DataFrame, required: DataFrame) -> DataFrame:
    """Each distinct required race with a flag: does ``entries`` hold it?"""
    present = entries.select(*RACE_KEY).distinct().withColumn("found", F.lit(True))
    return (required_race_keys(required).join(present, on=RACE_KEY, how="left")
            .select(*RACE_KEY, F.coalesce(F.col("found"), F.lit(False)).alias("found")))


def select_races(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose race is in ``wanted`` (exact key match)."""
    return df.join(required_race_keys(wanted), on=RACE_KEY, how="left_semi")


def ingest_report(events: DataFrame, results: DataFrame, entries: DataFrame) -> DataFrame:
    """Collection status of each non-test event, with subtotals.

    Race rows: FAILED when no result row landed, NO_DATA when results landed
    but no entry was built, otherwise SUCCESS with the number of entries.
    Season rows (race_name NULL) and one overall row (all keys NULL) carry
    the number of events, successes and entries, with status NULL.
    """
    races = non_test_events(events).select(
        "event_id", *SCOPE, "year", F.col("event_name").alias("race_name"))
    landed = results.select("event_id").distinct().withColumn("_landed", F.lit(True))
    built = entries.groupBy(*RACE_KEY).agg(F.count(F.lit(1)).alias("_built"))
    per_race = (races.join(landed, on="event_id", how="left")
                .join(built, on=RACE_KEY, how="left"))
    drivers = F.coalesce(F.col("_built"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_landed").isNull(), "FAILED")
              .when(drivers == 0, "NO_DATA").otherwise("SUCCESS"))
    race_rows = per_race.select(
        *SCOPE, "year", "race_name", status.alias("status"), drivers.alias("drivers"),
        F.lit(1).cast("bigint").alias("races"),
        (status == "SUCCESS").cast("bigint").alias("succeeded"))
    totals = [F.sum("drivers").alias("drivers"), F.sum("races").alias("races"),
              F.sum("succeeded").alias("succeeded")]
    seasons = race_rows.groupBy(*SCOPE, "year").agg(*totals).select(
        *SCOPE, "year", F.lit(None).cast("string").alias("race_name"),
        F.lit(None).cast("string").alias("status"), "drivers", "races", "succeeded")
    overall = race_rows.agg(*totals).select(
        F.lit(None).cast("bigint").alias("series_id"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("string").alias("race_name"), F.lit(None).cast("string").alias("status"),
        "drivers", "races", "succeeded")
    return race_rows.unionByName(seasons).unionByName(overall)


def latest_by_date(col: str | Column) -> Column:
    """The value of ``col`` on the latest row by race date then race name
    where it is not NULL (NULL if it never is)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.max_by(c, F.when(c.isNotNull(), F.struct("race_date", "race_name")))


def form_leaderboard(features: DataFrame, year: int, n: int = 10,
                     latest_cols: Sequence[str] = ("recent_podiums_5", "recent_points_avg_5"),
                     digits: int = 2) -> DataFrame:
    """Who is in form this season.

    One row per championship and driver with entries in ``year``: season
    podiums, the latest non-NULL value of each of ``latest_cols`` that season,
    and the career podium rate over all seasons rounded half-even. Ranked per
    championship by season podiums, then driver code; rows 1..n kept.
    """
    season = features.filter(F.col("year") == year).groupBy(*SCOPE, DRIVER).agg(
        F.sum("on_podium").cast("bigint").alias("season_podiums"),
        *[latest_by_date(c).alias(c) for c in latest_cols])
    career = (features.join(season.select(*SCOPE, DRIVER), on=[*SCOPE, DRIVER], how="left_semi")
              .groupBy(*SCOPE, DRIVER)
              .agg(F.bround(F.avg(F.col("on_podium").cast("double")), digits).alias("career_podium_rate")))
    order = Window.partitionBy(*SCOPE).orderBy(F.col("season_podiums").desc(), F.col(DRIVER))
    return (season.join(career, on=[*SCOPE, DRIVER], how="inner")
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= n)
            .select(*SCOPE, DRIVER, "season_podiums", *latest_cols, "career_podium_rate", "rank"))


def class_balance(df: DataFrame, label: str = "on_podium") -> DataFrame:
    """Count and share of each label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so a window over the whole (tiny) result is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         F.try_divide(F.col("rows").cast("double"), total.cast("double")).alias("share"))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count of each column, keeping columns that have any."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "nulls")
    return long.filter(F.col("nulls") > 0).select("column_name", F.col("nulls").cast("bigint"))

