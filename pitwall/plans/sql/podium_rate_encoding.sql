SELECT series_id, year, race_name, driver_abbreviation,
       avg(on_podium) OVER (PARTITION BY series_id, driver_abbreviation) AS driver_historical_podium_rate,
       CASE WHEN team_name IS NOT NULL THEN
           avg(on_podium) OVER (PARTITION BY series_id, team_name) END AS team_historical_podium_rate
FROM {entries}
