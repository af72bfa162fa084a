SELECT series_id, year, race_name, driver_abbreviation,
       CAST(sum(on_podium) OVER w AS BIGINT) AS team_recent_podiums_5,
       avg(finish_position) OVER w AS team_avg_finish_5,
       sum(points_scored) OVER w AS team_points_last_5
FROM {entries}
WHERE team_name IS NOT NULL
WINDOW w AS (PARTITION BY series_id, team_name
             ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST, driver_abbreviation
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
