SELECT event_id, series_id, year, race_name, driver, lap_number, lap_time_ms, compound,
       pit_in_ms, speed_i1
FROM laps
