SELECT series_id, year, race_name, driver_abbreviation, finish_position FROM {entries} e
WHERE EXISTS (SELECT 1 FROM required_races r WHERE r.series_id = e.series_id AND r.year = e.year
              AND r.race_name = e.race_name)
