"""Column expressions shared by pitwall operators."""

from pitwall.functions.columns import (
    KNOWN_COMPOUNDS,
    TIRE_WEIGHTS,
    confidence_band,
    consistency_score,
    lap_seconds,
    le_flag,
    matches,
    pit_stop_efficiency,
    podium_flag,
    slope_over,
    tire_strategy_score,
)

__all__ = [
    "KNOWN_COMPOUNDS", "TIRE_WEIGHTS", "consistency_score",
    "lap_seconds", "le_flag", "matches", "pit_stop_efficiency", "podium_flag",
    "slope_over", "tire_strategy_score",
]
