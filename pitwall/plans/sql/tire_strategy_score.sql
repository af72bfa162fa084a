SELECT series_id, year, race_name, driver_abbreviation,
       CASE WHEN total_laps_completed = 0 THEN NULL ELSE
           (1.2 * soft_tire_laps + 1.0 * medium_tire_laps + 0.9 * hard_tire_laps) / total_laps_completed
       END AS tire_strategy_score
FROM {entries}
