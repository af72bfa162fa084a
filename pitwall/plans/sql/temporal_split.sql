SELECT series_id, year, race_name, driver_abbreviation,
       CASE WHEN year < 2025 THEN 'train' ELSE 'test' END AS split
FROM {entries} WHERE year <= 2025
