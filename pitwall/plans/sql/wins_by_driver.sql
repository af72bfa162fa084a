SELECT series_id, driver_abbreviation, wins,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY wins DESC, driver_abbreviation) AS INTEGER) AS rank
FROM (SELECT series_id, driver_abbreviation, count(*) AS wins FROM {entries}
      WHERE year = 2025 AND finish_position = 1 GROUP BY series_id, driver_abbreviation)
