"""Column expressions shared by operators. All are native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tyre compounds counted in their own columns, with the entries column each feeds.
KNOWN_COMPOUNDS = {
    "SOFT": "soft_tire_laps",
    "MEDIUM": "medium_tire_laps",
    "HARD": "hard_tire_laps",
    "INTERMEDIATE": "intermediate_tire_laps",
    "WET": "wet_tire_laps",
}

# Weight of a lap on each slick compound in the tyre strategy score; wet and
# intermediate laps weigh nothing.
TIRE_WEIGHTS = {"soft_tire_laps": 1.2, "medium_tire_laps": 1.0, "hard_tire_laps": 0.9}

# Probability thresholds of the forecast confidence bands.
HIGH_CONFIDENCE = 0.85
MODERATE_CONFIDENCE = 0.65


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lap_seconds(ms: str | Column = "lap_time_ms") -> Column:
    """Lap duration in fractional seconds from integer milliseconds."""
    return col_or(ms) / F.lit(1000.0)


def wall_clock_micros(t: str | Column) -> Column:
    """Microseconds on the wall clock since 1970, of a timestamp without a zone: differences
    do not depend on the session's time zone."""
    t = col_or(t)
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def date_from_text(text: str | Column) -> Column:
    """The moment that a text names as ``YYYY-MM-DD``, alone or followed by a time after a space
    or T; midnight without a time. White space around it does not matter. NULL for any other text
    and for days that do not exist."""
    trimmed = F.regexp_replace(col_or(text), r"^\s+|\s+$", "")
    layout = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
    return F.when(trimmed.rlike(layout), trimmed.try_cast("timestamp_ntz"))


def podium_flag(finish: str | Column = "finish_position", top: int = 3) -> Column:
    """1 when the finish is within ``top``, else 0 (NULL finishes give 0)."""
    return F.when(col_or(finish) <= top, 1).otherwise(0).cast("int")


def le_flag(c: str | Column, limit: int) -> Column:
    """1 when the value is at most ``limit`` (no lower bound), else 0."""
    return F.when(col_or(c) <= limit, 1).otherwise(0).cast("int")


def tire_strategy_score(weights: Mapping[str, float] = TIRE_WEIGHTS,
                        laps: str | Column = "total_laps_completed") -> Column:
    """Weighted share of timed laps on slick compounds."""
    total = None
    for column, weight in weights.items():
        term = F.lit(float(weight)) * F.col(column)
        total = term if total is None else total + term
    return F.try_divide(total, col_or(laps).cast("double"))


def pit_stop_efficiency(stops: str | Column = "num_pit_stops") -> Column:
    """1 / (stops + 1)."""
    return F.lit(1.0) / (col_or(stops) + F.lit(1)).cast("double")


def consistency_score(variance: str | Column = "lap_time_variance", eps: float = 0.001) -> Column:
    """1 / (lap-time coefficient of variation + eps); NULL stays NULL."""
    return F.try_divide(F.lit(1.0), col_or(variance) + F.lit(eps))


def confidence_band(p: str | Column = "probability") -> Column:
    """'high' above 0.85, 'moderate' above 0.65, otherwise 'low'."""
    p = col_or(p)
    return (F.when(p > HIGH_CONFIDENCE, "high")
            .when(p > MODERATE_CONFIDENCE, "moderate")
            .otherwise("low"))


def matches(c: str | Column, pattern: str) -> Column:
    """Case-insensitive regular-expression search; NULL never matches."""
    return F.coalesce(col_or(c).rlike("(?iu)" + pattern), F.lit(False))


def slope_over(y: str | Column, x: str | Column, window, otherwise: float | None = 0.0) -> Column:
    """Least-squares slope of y on x over a window frame.

    The slope is defined only when the frame holds two or more rows and none of
    them has a NULL y; every other frame gives ``otherwise``.
    """
    y, x = col_or(y), col_or(x)
    rows = F.count(F.lit(1)).over(window)
    with_y = F.count(y).over(window)
    slope = F.regr_slope(y, x).over(window)
    return (F.when((rows >= 2) & (rows == with_y), F.coalesce(slope, F.lit(0.0)))
            .otherwise(F.lit(otherwise)))
