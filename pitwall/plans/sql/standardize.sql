WITH e AS (SELECT * FROM {entries} WHERE year <= 2025),
s AS (SELECT avg(avg_lap_time) m1, stddev_pop(avg_lap_time) s1, avg(points_scored) m2, stddev_pop(points_scored) s2,
             avg(grid_position) m3, stddev_pop(grid_position) s3 FROM e WHERE year < 2025)
SELECT series_id, year, race_name, driver_abbreviation,
       (avg_lap_time - m1) / CASE WHEN coalesce(s1, 0) = 0 THEN 1 ELSE s1 END AS avg_lap_time,
       (points_scored - m2) / CASE WHEN coalesce(s2, 0) = 0 THEN 1 ELSE s2 END AS points_scored,
       (grid_position - m3) / CASE WHEN coalesce(s3, 0) = 0 THEN 1 ELSE s3 END AS grid_position
FROM e, s
