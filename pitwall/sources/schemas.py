"""Declared schemas of the raw feeds and of the tables pitwall derives from them.

Raw tables are read against these declarations: a required column that is
absent fails the read early, an absent optional column appears as typed NULLs,
and every present column is cast to its declared type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOL = BooleanType()
TS = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its ordered columns and the ones it may lack."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    optional: frozenset[str] = frozenset()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def required(self) -> list[str]:
        return [n for n, _ in self.columns if n not in self.optional]


CIRCUITS = TableSpec("circuits", (
    ("circuit_id", BIGINT), ("circuit_name", STRING), ("location", STRING),
    ("country", STRING), ("length_km", DOUBLE), ("latitude", DOUBLE),
    ("longitude", DOUBLE),
))

RACE_EVENTS = TableSpec("race_events", (
    ("event_id", BIGINT), ("series_id", BIGINT), ("series_name", STRING),
    ("year", INT), ("round_number", INT), ("event_name", STRING),
    ("event_format", STRING), ("event_date", TS), ("session_date", TS),
    ("location", STRING), ("country", STRING), ("circuit_id", BIGINT),
), optional=frozenset({"series_name", "round_number", "country", "circuit_id"}))

RACE_RESULTS = TableSpec("race_results", (
    ("event_id", BIGINT), ("series_id", BIGINT), ("year", INT),
    ("race_name", STRING), ("abbreviation", STRING), ("driver_number", STRING),
    ("team_name", STRING), ("grid_position", DOUBLE), ("position", DOUBLE),
    ("points", DOUBLE), ("status", STRING), ("laps_completed", INT),
    ("batch_id", BIGINT), ("delivered_at", TS),
), optional=frozenset({"points", "status", "laps_completed"}))

LAPS = TableSpec("laps", (
    ("event_id", BIGINT), ("series_id", BIGINT), ("year", INT),
    ("race_name", STRING), ("driver", STRING), ("driver_number", STRING),
    ("lap_number", INT), ("lap_time_ms", BIGINT), ("sector1_ms", BIGINT),
    ("sector2_ms", BIGINT), ("sector3_ms", BIGINT), ("compound", STRING),
    ("tyre_life", DOUBLE), ("stint", INT), ("pit_in_ms", BIGINT),
    ("pit_out_ms", BIGINT), ("speed_i1", DOUBLE), ("speed_st", DOUBLE),
    ("track_status", STRING), ("is_accurate", BOOL),
    ("lap_start_time", TS), ("received_at", TS),
), optional=frozenset({
    "sector1_ms", "sector2_ms", "sector3_ms", "tyre_life", "stint",
    "pit_out_ms", "speed_i1", "speed_st", "track_status", "is_accurate",
    "lap_start_time", "received_at",
}))

WEATHER_SAMPLES = TableSpec("weather_samples", (
    ("event_id", BIGINT), ("series_id", BIGINT), ("year", INT),
    ("race_name", STRING), ("sample_time", TS), ("air_temp", DOUBLE),
    ("track_temp", DOUBLE), ("humidity", DOUBLE), ("pressure", DOUBLE),
    ("wind_speed", DOUBLE), ("wind_direction", INT), ("rainfall", BOOL),
), optional=frozenset({"track_temp", "pressure", "wind_speed", "wind_direction"}))

RACE_MANIFESTS = TableSpec("race_manifests", (
    ("manifest_id", BIGINT), ("event_id", BIGINT), ("series_id", BIGINT),
    ("year", INT), ("race_name", STRING), ("kind", STRING), ("landed_at", TS),
))

REQUIRED_RACES = TableSpec("required_races", (
    ("series_id", BIGINT), ("year", INT), ("race_name", STRING),
    ("source", STRING),
), optional=frozenset({"source"}))

RAW_TABLES = {spec.name: spec for spec in (
    CIRCUITS, RACE_EVENTS, RACE_RESULTS, LAPS, WEATHER_SAMPLES,
    RACE_MANIFESTS, REQUIRED_RACES,
)}

# A race is identified by its championship and season plus its name.
RACE_KEY = ["series_id", "year", "race_name"]
# One entry is one driver in one race.
ENTRY_KEY = RACE_KEY + ["driver_abbreviation"]

# The entries table: one row per driver per race, in this column order.
ENTRIES = StructType([StructField(n, t, True) for n, t in (
    ("series_id", BIGINT), ("year", INT), ("race_name", STRING),
    ("race_date", TS), ("circuit_name", STRING), ("country", STRING),
    ("driver_abbreviation", STRING), ("driver_number", STRING),
    ("team_name", STRING), ("grid_position", INT), ("finish_position", INT),
    ("on_podium", INT), ("points_scored", DOUBLE), ("avg_lap_time", DOUBLE),
    ("fastest_lap_time", DOUBLE), ("slowest_lap_time", DOUBLE),
    ("lap_time_std", DOUBLE), ("lap_time_variance", DOUBLE),
    ("lap_time_range", DOUBLE), ("num_pit_stops", BIGINT),
    ("total_laps_completed", BIGINT), ("soft_tire_laps", BIGINT),
    ("medium_tire_laps", BIGINT), ("hard_tire_laps", BIGINT),
    ("intermediate_tire_laps", BIGINT), ("wet_tire_laps", BIGINT),
    ("avg_speed", DOUBLE), ("max_speed", DOUBLE), ("avg_air_temp", DOUBLE),
    ("avg_humidity", DOUBLE), ("rainfall", BOOL),
)])

ENTRIES_COLUMNS = [f.name for f in ENTRIES.fields]

# The first collector's narrower layout: no sentinels, and these columns absent.
BASIC_DROPPED = (
    "country", "points_scored", "slowest_lap_time", "lap_time_range",
    "intermediate_tire_laps", "wet_tire_laps", "avg_speed", "max_speed",
)
ENTRIES_BASIC_COLUMNS = [c for c in ENTRIES_COLUMNS if c not in BASIC_DROPPED]

# Columns build_features appends to the entries table, in order.
FEATURE_COLUMNS = [
    "recent_podiums_5", "recent_podiums_3",
    "recent_points_avg_5", "recent_points_avg_3",
    "recent_finish_avg_5", "recent_finish_avg_3",
    "is_hot_streak", "performance_trend",
    "team_recent_podiums_5", "team_avg_finish_5", "team_points_last_5",
    "season_progress", "season_points_cumulative", "championship_position",
    "points_gap_to_leader",
    "circuit_historical_podiums", "circuit_historical_avg_finish",
    "circuit_experience",
    "starts_top10", "starts_top5", "starts_front_row",
    "recent_grid_avg_5", "qualifying_trend",
    "tire_strategy_score", "pit_stop_efficiency", "consistency_score",
    "driver_historical_podium_rate", "team_historical_podium_rate",
    "circuit_difficulty",
]

# Identifiers and outcomes that never feed a model: the first eight entry
# columns (with the series scope), the finish, the label and the points.
NON_INPUT_COLUMNS = [
    "series_id", "year", "race_name", "race_date", "circuit_name", "country",
    "driver_abbreviation", "driver_number", "team_name",
    "finish_position", "on_podium", "points_scored",
]

MODEL_INPUTS = [c for c in ENTRIES_COLUMNS + FEATURE_COLUMNS
                if c not in NON_INPUT_COLUMNS]

LABEL = "on_podium"
