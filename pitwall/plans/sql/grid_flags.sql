SELECT series_id, year, race_name, driver_abbreviation,
       CAST(CASE WHEN grid_position <= 10 THEN 1 ELSE 0 END AS INTEGER) AS starts_top10,
       CAST(CASE WHEN grid_position <= 5 THEN 1 ELSE 0 END AS INTEGER) AS starts_top5,
       CAST(CASE WHEN grid_position <= 2 THEN 1 ELSE 0 END AS INTEGER) AS starts_front_row
FROM {entries}
