SELECT count(*) AS rows, 30 AS columns, count_if(on_podium = 1) AS podium_rows,
       count_if(on_podium IS DISTINCT FROM 1) AS other_rows,
       list_sort(list(DISTINCT year)) AS years, count(DISTINCT race_name) AS race_names,
       count(DISTINCT (series_id, year, race_name)) AS races,
       count(DISTINCT driver_abbreviation) AS drivers
FROM {entries}
