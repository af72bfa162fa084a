SELECT series_id, year, race_name, driver_abbreviation, circuit_name, team_name
FROM {entries} WHERE regexp_matches(circuit_name, 'ville', 'i')
