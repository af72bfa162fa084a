SELECT event_id, driver, compound, count(lap_time_ms) AS timed_laps,
       avg(lap_time_ms) / 1000.0 AS mean_lap_seconds
FROM (SELECT DISTINCT event_id, driver, lap_number, lap_time_ms, compound
      FROM laps WHERE compound IS NOT NULL)
GROUP BY event_id, driver, compound
