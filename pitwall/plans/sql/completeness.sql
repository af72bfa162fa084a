WITH s AS (SELECT series_id, year, count(DISTINCT race_name) AS races, count(*) AS entries
           FROM {entries} GROUP BY series_id, year),
     grid AS (SELECT series_id, y.year FROM (SELECT DISTINCT series_id FROM {entries}),
              (SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS year) y)
SELECT g.series_id, CAST(g.year AS INTEGER) AS year, coalesce(s.races, 0) AS races,
       coalesce(s.races, 0) * 20 AS expected, coalesce(s.entries, 0) AS entries,
       CASE WHEN coalesce(s.races, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(s.entries, 0) AS DOUBLE) / (s.races * 20) * 100.0 END AS completeness_pct
FROM grid g LEFT JOIN s ON s.series_id = g.series_id AND s.year = g.year
