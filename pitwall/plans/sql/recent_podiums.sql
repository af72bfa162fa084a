SELECT series_id, year, race_name, driver_abbreviation,
       CAST(sum(on_podium) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS recent_podiums_5,
       CAST(sum(on_podium) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS recent_podiums_3
FROM {entries}
