SELECT series_id, year, race_name, driver_abbreviation,
       CASE WHEN n >= 2 AND n = ny THEN coalesce(slope, 0.0) ELSE 0.0 END AS performance_trend
FROM (
    SELECT *,
           count(*) OVER w AS n, count(points_scored) OVER w AS ny,
           regr_slope(points_scored, i) OVER w AS slope
    FROM (SELECT *, CAST(row_number() OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST) AS DOUBLE) AS i FROM {entries})
    WINDOW w AS (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
