SELECT series_id, year, race_name, driver_abbreviation, team_name, finish_position, avg_lap_time FROM {entries}
