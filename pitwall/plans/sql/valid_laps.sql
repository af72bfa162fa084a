SELECT event_id, driver, lap_number, lap_time_ms / 1000.0 AS lap_seconds, compound
FROM laps WHERE lap_time_ms IS NOT NULL
