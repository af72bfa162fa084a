SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY race_date ASC NULLS LAST, race_name) AS INTEGER) AS race_number
FROM (SELECT series_id, year, race_name, min(race_date) AS race_date, count(*) AS entries
      FROM {entries} WHERE year = 2025 GROUP BY series_id, year, race_name)
