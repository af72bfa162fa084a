SELECT c.series_id, c.year, c.race_name, c.race_number, c.race_date, coalesce(w.winner, 'N/A') AS winner
FROM {calendar} c
LEFT JOIN (SELECT series_id, year, race_name, min(driver_abbreviation) AS winner FROM {entries}
           WHERE year = 2025 AND finish_position = 1 GROUP BY series_id, year, race_name) w
  ON w.series_id = c.series_id AND w.year = c.year AND w.race_name = c.race_name
