"""Feature engineering on the entries table with window functions.

Windows are grouped by partitioning so that Spark shuffles entries as few
times as possible:

- per driver (series, driver): trailing form, running season points (the
  season is a finer partition of the same rows), circuit history, grid form
  and the driver's podium rate all sort one exchange of the entries;
- per season (series, year): season progress, standings and the gap to the
  leader, which refine the same partitioning by race date;
- per team (series, team): team form and the team's podium rate;
- per circuit (series, circuit): the spread of finishing positions.

Every frame is bounded by one driver's, team's, season's or circuit's entries
within one championship, so no window partition grows with the number of
championships. Orders are explicit and end in a unique key, so results do not
depend on input order or partition count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import (
    consistency_score,
    le_flag,
    pit_stop_efficiency,
    slope_over,
    tire_strategy_score,
)
from pitwall.session import materialize
from pitwall.sources.schemas import ENTRIES_COLUMNS, FEATURE_COLUMNS

SCOPE = ["series_id"]
DRIVER = "driver_abbreviation"

# Values that replace NULLs in features with a natural neutral value.
FILL_CONSTANTS = {
    "performance_trend": 0.0,
    "qualifying_trend": 0.0,
    "circuit_historical_podiums": 0,
    "circuit_historical_avg_finish": 10.0,
}
# Columns whose NULLs become the column's mean over the whole table.
FILL_MEANS = ("circuit_difficulty", "avg_speed", "max_speed")


def _chrono() -> list[Column]:
    return [F.col("race_date").asc_nulls_last(), F.col("race_name").asc_nulls_last()]


def driver_window(scope: Sequence[str] = SCOPE) -> Window:
    """A driver's entries in date order, across seasons."""
    return Window.partitionBy(*scope, DRIVER).orderBy(*_chrono())


def trailing(w: Window, n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)



# Each feature is a mapping from column name to expression, so that many
# features are added in one ``withColumns`` call: the plan is analysed once per
# stage rather than once per column, and window expressions that share a
# partitioning and order are evaluated by one window operator.
Columns = dict[str, Column]


def recent_podiums_columns(sizes: Sequence[int] = (5, 3), scope: Sequence[str] = SCOPE) -> Columns:
    w = driver_window(scope)
    return {f"recent_podiums_{n}": F.sum("on_podium").over(trailing(w, n)).cast("bigint") for n in sizes}


def recent_podiums(df: DataFrame, sizes: Sequence[int] = (5, 3),
                   scope: Sequence[str] = SCOPE) -> DataFrame:
    """``recent_podiums_<n>``: podiums in the driver's last n entries."""
    return df.withColumns(recent_podiums_columns(sizes, scope))


def recent_points_columns(sizes: Sequence[int] = (5, 3), scope: Sequence[str] = SCOPE) -> Columns:
    w = driver_window(scope)
    return {f"recent_points_avg_{n}": F.avg("points_scored").over(trailing(w, n)) for n in sizes}


def recent_points(df: DataFrame, sizes: Sequence[int] = (5, 3),
                  scope: Sequence[str] = SCOPE) -> DataFrame:
    """``recent_points_avg_<n>``: mean non-NULL points over the last n entries."""
    return df.withColumns(recent_points_columns(sizes, scope))


def recent_finish_columns(sizes: Sequence[int] = (5, 3), scope: Sequence[str] = SCOPE) -> Columns:
    w = driver_window(scope)
    finish = F.col("finish_position").cast("double")
    return {f"recent_finish_avg_{n}": F.avg(finish).over(trailing(w, n)) for n in sizes}


def recent_finish(df: DataFrame, sizes: Sequence[int] = (5, 3),
                  scope: Sequence[str] = SCOPE) -> DataFrame:
    """``recent_finish_avg_<n>``: mean finish over the last n entries, the
    unclassified sentinel included."""
    return df.withColumns(recent_finish_columns(sizes, scope))


def hot_streak_columns(size: int = 3, at_least: int = 2, scope: Sequence[str] = SCOPE) -> Columns:
    podiums = F.sum("on_podium").over(trailing(driver_window(scope), size))
    return {"is_hot_streak": (podiums >= at_least).cast("int")}


def hot_streak(df: DataFrame, size: int = 3, at_least: int = 2,
               scope: Sequence[str] = SCOPE) -> DataFrame:
    """``is_hot_streak``: 1 with at least two podiums in the last three
    entries (not necessarily consecutive)."""
    return df.withColumns(hot_streak_columns(size, at_least, scope))


def entry_index_columns(scope: Sequence[str] = SCOPE) -> Columns:
    """``_entry_index``: 1, 2, ... along each driver's entries, the x of the trend slopes."""
    return {"_entry_index": F.row_number().over(driver_window(scope)).cast("double")}


def _entry_index(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    if "_entry_index" in df.columns:
        return df
    return df.withColumns(entry_index_columns(scope))


def performance_trend_columns(size: int = 5, scope: Sequence[str] = SCOPE) -> Columns:
    w = trailing(driver_window(scope), size)
    return {"performance_trend": slope_over("points_scored", "_entry_index", w)}


def performance_trend(df: DataFrame, size: int = 5, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``performance_trend``: least-squares slope of points against entry
    index over the last five entries; 0 with fewer than two entries or a NULL
    in the frame."""
    return _entry_index(df, scope).withColumns(performance_trend_columns(size, scope))


def recent_grid_columns(size: int = 5, scope: Sequence[str] = SCOPE) -> Columns:
    w = trailing(driver_window(scope), size)
    return {f"recent_grid_avg_{size}": F.avg(F.col("grid_position").cast("double")).over(w)}


def recent_grid(df: DataFrame, size: int = 5, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``recent_grid_avg_5``: mean grid slot over the last five entries."""
    return df.withColumns(recent_grid_columns(size, scope))


def qualifying_trend_columns(size: int = 5, scope: Sequence[str] = SCOPE) -> Columns:
    w = trailing(driver_window(scope), size)
    return {"qualifying_trend": slope_over(F.col("grid_position").cast("double"), "_entry_index", w)}


def qualifying_trend(df: DataFrame, size: int = 5, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``qualifying_trend``: slope of grid slot against entry index over the
    last five entries; negative means improving."""
    return _entry_index(df, scope).withColumns(qualifying_trend_columns(size, scope))


def season_points_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = (Window.partitionBy(*scope, DRIVER, "year").orderBy(*_chrono())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return {"season_points_cumulative":
            F.when(F.col("points_scored").isNotNull(), F.sum("points_scored").over(w))}


def season_points(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``season_points_cumulative``: running points within the season. An
    entry with NULL points stays NULL; the total resumes after it."""
    return df.withColumns(season_points_columns(scope))


def circuit_history_columns(default_finish: float = 10.0, scope: Sequence[str] = SCOPE) -> Columns:
    w = Window.partitionBy(*scope, DRIVER, "circuit_name").orderBy(*_chrono())
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "circuit_historical_podiums":
            F.coalesce(F.sum("on_podium").over(earlier), F.lit(0)).cast("bigint"),
        "circuit_historical_avg_finish":
            F.coalesce(F.avg(F.col("finish_position").cast("double")).over(earlier),
                       F.lit(float(default_finish))),
        "circuit_experience": (F.row_number().over(w) - 1).cast("int"),
    }


def circuit_history(df: DataFrame, default_finish: float = 10.0,
                    scope: Sequence[str] = SCOPE) -> DataFrame:
    """Podiums, mean finish and visit count on the driver's earlier visits
    to the same circuit (0, ``default_finish`` and 0 without any)."""
    return df.withColumns(circuit_history_columns(default_finish, scope))


def driver_podium_rate_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = Window.partitionBy(*scope, DRIVER)
    return {"driver_historical_podium_rate": F.avg(F.col("on_podium").cast("double")).over(w)}


def driver_podium_rate(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``driver_historical_podium_rate``: share of podiums over all of the
    driver's entries, the current one included."""
    return df.withColumns(driver_podium_rate_columns(scope))


def team_podium_rate_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = Window.partitionBy(*scope, "team_name")
    return {"team_historical_podium_rate":
            F.when(F.col("team_name").isNotNull(), F.avg(F.col("on_podium").cast("double")).over(w))}


def team_podium_rate(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``team_historical_podium_rate``: share of podiums over all of the
    team's entries; NULL for a NULL team."""
    return df.withColumns(team_podium_rate_columns(scope))


def podium_rate_encoding(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Unsmoothed target encoding of driver and team by podium rate."""
    return df.withColumns({**driver_podium_rate_columns(scope), **team_podium_rate_columns(scope)})


def team_form_columns(size: int = 5, scope: Sequence[str] = SCOPE) -> Columns:
    w = trailing(Window.partitionBy(*scope, "team_name")
                 .orderBy(*_chrono(), F.col(DRIVER).asc_nulls_last()), size)
    has_team = F.col("team_name").isNotNull()
    return {
        f"team_recent_podiums_{size}": F.when(has_team, F.sum("on_podium").over(w)).cast("bigint"),
        f"team_avg_finish_{size}":
            F.when(has_team, F.avg(F.col("finish_position").cast("double")).over(w)),
        f"team_points_last_{size}": F.when(has_team, F.sum("points_scored").over(w)),
    }


def team_form(df: DataFrame, size: int = 5, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Team podiums, mean finish and points over the team's last five rows
    (rows, not races: team-mates each count). Rows without a team get NULLs."""
    return df.withColumns(team_form_columns(size, scope))


def date_rank_columns(scope: Sequence[str] = SCOPE) -> Columns:
    """``_date_rank``: dense rank of the race date within the season."""
    season = Window.partitionBy(*scope, "year").orderBy(F.col("race_date").asc_nulls_last())
    return {"_date_rank": F.dense_rank().over(season)}


def season_progress_columns(scope: Sequence[str] = SCOPE) -> Columns:
    season = Window.partitionBy(*scope, "year")
    dated = F.when(F.col("race_date").isNotNull(), F.col("_date_rank"))
    return {"season_progress": F.try_divide(dated.cast("double"), F.max(dated).over(season))}


def season_progress(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``season_progress``: dense rank of the race date among the season's
    distinct dates, divided by their number; the newest race reads 1.0."""
    return (df.withColumns(date_rank_columns(scope))
            .withColumns(season_progress_columns(scope)).drop("_date_rank"))


def championship_position_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = (Window.partitionBy(*scope, "year", "race_date")
         .orderBy(F.col("season_points_cumulative").desc_nulls_last()))
    return {"championship_position":
            F.when(F.col("season_points_cumulative").isNotNull(), F.rank().over(w)).cast("int")}


def championship_position(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Rank by running season points among the rows of each race date;
    ties share the best rank; NULL points stay NULL and take no rank."""
    return df.withColumns(championship_position_columns(scope))


def points_gap_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = Window.partitionBy(*scope, "year", "race_date")
    return {"points_gap_to_leader":
            F.max("season_points_cumulative").over(w) - F.col("season_points_cumulative")}


def points_gap_to_leader(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Leader's running points minus the driver's own, per race date."""
    return df.withColumns(points_gap_columns(scope))


def circuit_difficulty_columns(scope: Sequence[str] = SCOPE) -> Columns:
    w = Window.partitionBy(*scope, "circuit_name")
    return {"circuit_difficulty":
            F.when(F.col("circuit_name").isNotNull(),
                   F.stddev_samp(F.col("finish_position").cast("double")).over(w))}


def circuit_difficulty(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Sample deviation of finishing positions (sentinel included) over all
    entries at the same circuit; NULL for one entry or a NULL circuit."""
    return df.withColumns(circuit_difficulty_columns(scope))


def grid_flag_columns(col: str = "grid_position") -> Columns:
    return {"starts_top10": le_flag(col, 10), "starts_top5": le_flag(col, 5),
            "starts_front_row": le_flag(col, 2)}


def grid_flags(df: DataFrame, col: str = "grid_position") -> DataFrame:
    """0/1 flags for a grid slot within the top ten, top five and front row
    (no lower bound: a pit-lane start, slot 0, sets all three)."""
    return df.withColumns(grid_flag_columns(col))


def strategy_columns() -> Columns:
    return {"tire_strategy_score": tire_strategy_score(),
            "pit_stop_efficiency": pit_stop_efficiency(),
            "consistency_score": consistency_score()}


def strategy_scores(df: DataFrame) -> DataFrame:
    """Tyre strategy score, pit stop efficiency and lap-time consistency."""
    return df.withColumns(strategy_columns())

def fill_constants(df: DataFrame, values: Mapping[str, object] = FILL_CONSTANTS) -> DataFrame:
    """Replace NULLs of the named columns with fixed values."""
    return df.na.fill({k: v for k, v in values.items() if k in df.columns})


def fill_means(df: DataFrame, cols: Sequence[str] = FILL_MEANS) -> DataFrame:
    """Replace NULLs with the column's mean over all rows.

    The means come from one global aggregate (a partial per task, then one
    row), and that single row is joined back by broadcast.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])



def driver_feature_columns(scope: Sequence[str] = SCOPE) -> Columns:
    """Every per-driver window feature (``_entry_index`` must be present)."""
    return {
        **recent_podiums_columns((5, 3), scope),
        **recent_points_columns((5, 3), scope),
        **recent_finish_columns((5, 3), scope),
        **hot_streak_columns(3, 2, scope),
        **performance_trend_columns(5, scope),
        **recent_grid_columns(5, scope),
        **qualifying_trend_columns(5, scope),
        **driver_podium_rate_columns(scope),
        **season_points_columns(scope),
        **circuit_history_columns(10.0, scope),
    }


def add_driver_features(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Every per-driver window feature; all share one shuffle of the entries."""
    return (_entry_index(df, scope).withColumns(driver_feature_columns(scope))
            .drop("_entry_index"))


def add_season_features(df: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Season progress, standings and the gap to the leader (running season
    points must be present)."""
    return (df.withColumns(date_rank_columns(scope))
            .withColumns({**season_progress_columns(scope), **championship_position_columns(scope),
                          **points_gap_columns(scope)})
            .drop("_date_rank"))


def unfilled_features(entries: DataFrame, scope: Sequence[str] = SCOPE, whole: bool = False) -> DataFrame:
    """Entries plus the 29 feature columns, in their documented order, before the
    gaps that take a column mean are filled.

    Rows without a team or circuit are left out, as team and circuit statistics are
    undefined for them; with ``whole`` they stay, with NULL in these. Gaps with a natural value are filled: both trends
    with 0, circuit podiums with 0, circuit mean finish with 10. Every value
    depends on rows of its own championship only, so championships can be
    recomputed one by one.

    The columns are added in three stages, ordered so that the entries are
    shuffled once per partitioning: the driver's entry index; the driver
    features (trends read the index) with the season date rank; then season
    progress and standings (which read the rank and running season points),
    team and circuit features. A partitioning by season also serves the
    per-race standings, so the plan has four exchanges: driver, season, team
    and circuit.
    """
    df = entries.filter(F.col(DRIVER).isNotNull())
    df = df.withColumns(entry_index_columns(scope))
    df = df.withColumns({**driver_feature_columns(scope), **date_rank_columns(scope)})
    df = df.withColumns({
        **season_progress_columns(scope),
        **championship_position_columns(scope),
        **points_gap_columns(scope),
        **team_form_columns(5, scope),
        **team_podium_rate_columns(scope),
        **circuit_difficulty_columns(scope),
        **grid_flag_columns(),
        **strategy_columns(),
    })
    df = df.drop("_entry_index", "_date_rank")
    if whole:
        at_circuit = F.col("circuit_name").isNotNull()
        df = df.withColumns({c: F.when(at_circuit, F.col(c)) for c in circuit_history_columns(10.0, scope)})
    else:
        df = df.filter(F.col("team_name").isNotNull() & F.col("circuit_name").isNotNull())
    return fill_constants(df.select(*ENTRIES_COLUMNS, *FEATURE_COLUMNS))


def add_features(entries: DataFrame, scope: Sequence[str] = SCOPE, materialized: bool = True) -> DataFrame:
    """:func:`unfilled_features` with the remaining gaps, those of circuit
    difficulty and both speeds, filled by their column means.

    The column means need a pass over the finished features before the fill.
    With ``materialized`` the unfilled features are written once under the
    checkpoint folder and both the means and the fill read them, so the
    entries and their windows are computed once; without it the plan stays
    lazy and computes them for each of the two passes.
    """
    df = unfilled_features(entries, scope)
    if materialized:
        df = materialize(df, "features-unfilled")
    return fill_means(df)
