SELECT series_id, year, race_name, driver_abbreviation,
       CAST(CASE WHEN sum(on_podium) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_hot_streak
FROM {entries}
