SELECT series_id, year, race_name, driver_abbreviation,
       CASE WHEN circuit_name IS NOT NULL THEN
           stddev_samp(finish_position) OVER (PARTITION BY series_id, circuit_name) END AS circuit_difficulty
FROM {entries}
