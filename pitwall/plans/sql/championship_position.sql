SELECT series_id, year, race_name, driver_abbreviation,
       CAST(CASE WHEN season_points_cumulative IS NOT NULL THEN
           rank() OVER (PARTITION BY series_id, year, race_date
                        ORDER BY season_points_cumulative DESC NULLS LAST) END AS INTEGER) AS championship_position
FROM {season_points}
