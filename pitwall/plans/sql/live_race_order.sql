SELECT event_id, driver,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY last_lap DESC, last_lap_start, driver) AS INTEGER) AS race_position,
       last_lap, last_lap_start, fastest_lap_seconds, timed_laps
FROM (SELECT event_id, driver, max(lap_number) AS last_lap, arg_max(lap_start_time, lap_number) AS last_lap_start,
             min(lap_time_ms) / 1000.0 AS fastest_lap_seconds, count(lap_time_ms) AS timed_laps
      FROM {race_laps} GROUP BY event_id, driver)
