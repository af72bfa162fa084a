SELECT DISTINCT series_id, driver_abbreviation FROM {entries} WHERE year = 2025
