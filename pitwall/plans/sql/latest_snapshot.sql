WITH f AS (
    SELECT *,
           CAST(sum(on_podium) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS rp5,
           avg(points_scored) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ra5
    FROM {entries}),
kept AS (SELECT * FROM f WHERE team_name IS NOT NULL AND circuit_name IS NOT NULL),
filled AS (SELECT *, coalesce(avg_speed, (SELECT avg(avg_speed) FROM kept)) AS speed FROM kept)
SELECT series_id, driver_abbreviation,
       arg_max(team_name, (race_date, race_name)) FILTER (WHERE team_name IS NOT NULL) AS team_name,
       arg_max(rp5, (race_date, race_name)) FILTER (WHERE rp5 IS NOT NULL) AS recent_podiums_5,
       arg_max(ra5, (race_date, race_name)) FILTER (WHERE ra5 IS NOT NULL) AS recent_points_avg_5,
       arg_max(speed, (race_date, race_name)) FILTER (WHERE speed IS NOT NULL) AS avg_speed
FROM filled WHERE year = 2025
GROUP BY series_id, driver_abbreviation
