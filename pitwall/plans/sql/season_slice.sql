SELECT series_id, year, race_name, driver_abbreviation, finish_position FROM {entries} WHERE year = 2025
