SELECT series_id, year, race_name, driver_abbreviation, CAST(grid_position AS DOUBLE) AS grid_position,
       points_scored, 0.0 AS absent_input
FROM {entries}
