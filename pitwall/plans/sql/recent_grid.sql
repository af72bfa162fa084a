SELECT series_id, year, race_name, driver_abbreviation,
       avg(grid_position) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_grid_avg_5
FROM {entries}
