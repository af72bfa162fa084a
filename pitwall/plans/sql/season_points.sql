SELECT series_id, year, race_name, driver_abbreviation, season_points_cumulative
FROM {season_points}
