SELECT series_id, year, race_name, driver_abbreviation, points_scored FROM {entries}
