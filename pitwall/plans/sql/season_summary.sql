SELECT series_id, year, count(DISTINCT race_name) AS races, count(*) AS entries,
       count_if(on_podium = 1) AS podiums
FROM {entries} GROUP BY series_id, year
