SELECT series_id, year, race_name, driver_abbreviation,
       max(season_points_cumulative) OVER (PARTITION BY series_id, year, race_date)
           - season_points_cumulative AS points_gap_to_leader
FROM {season_points}
