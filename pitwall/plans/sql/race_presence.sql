SELECT r.series_id, r.year, r.race_name,
       EXISTS (SELECT 1 FROM {entries} e WHERE e.series_id = r.series_id AND e.year = r.year
               AND e.race_name = r.race_name) AS found
FROM (SELECT DISTINCT series_id, year, race_name FROM required_races) r
