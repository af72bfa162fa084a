WITH e AS (SELECT * FROM {entries}),
     s AS (SELECT min(series_id) AS series_id FROM e),
     r AS (SELECT series_id, year, race_name FROM e WHERE series_id = (SELECT series_id FROM s)
           ORDER BY race_date DESC NULLS LAST, race_name DESC LIMIT 1)
SELECT driver_abbreviation, team_name, finish_position, points_scored
FROM e JOIN r USING (series_id, year, race_name)
WHERE on_podium = 1
