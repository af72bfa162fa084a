WITH e AS (SELECT *, CASE WHEN grid_position = 0 THEN 99 ELSE grid_position END AS slot FROM {entries} WHERE team_name IS NOT NULL)
SELECT a.series_id, a.year, a.team_name, a.driver_abbreviation AS driver_a, b.driver_abbreviation AS driver_b, count(*) AS races,
       count_if(a.slot < b.slot) AS grid_a, count_if(b.slot < a.slot) AS grid_b,
       count_if(a.finish_position < b.finish_position) AS finish_a, count_if(b.finish_position < a.finish_position) AS finish_b,
       sum(coalesce(a.points_scored, 0)) AS points_a, sum(coalesce(b.points_scored, 0)) AS points_b
FROM e a JOIN e b ON b.series_id = a.series_id AND b.year = a.year AND b.race_name = a.race_name AND b.team_name = a.team_name
                 AND b.driver_abbreviation > a.driver_abbreviation
GROUP BY ALL
