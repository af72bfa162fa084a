SELECT series_id, year, race_name, driver_abbreviation,
       1.0 / (lap_time_variance + 0.001) AS consistency_score
FROM {entries}
