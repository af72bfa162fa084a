SELECT e.series_id, e.year, e.race_name, e.driver_abbreviation,
       CAST(d.r AS DOUBLE) / d.k AS season_progress
FROM {entries} e
LEFT JOIN (
    SELECT series_id, year, race_date,
           dense_rank() OVER (PARTITION BY series_id, year ORDER BY race_date) AS r,
           count(*) OVER (PARTITION BY series_id, year) AS k
    FROM (SELECT DISTINCT series_id, year, race_date FROM {entries} WHERE race_date IS NOT NULL)
) d ON d.series_id = e.series_id AND d.year = e.year AND d.race_date = e.race_date
