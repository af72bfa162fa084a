SELECT *,
       CASE WHEN points_scored IS NOT NULL THEN
           sum(points_scored) OVER (PARTITION BY series_id, year, driver_abbreviation
                                    ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS season_points_cumulative
FROM {entries}
