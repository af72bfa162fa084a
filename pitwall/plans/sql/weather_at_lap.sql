SELECT l.event_id, l.driver, l.lap_number, w.sample_time, w.air_temp, w.track_temp, w.humidity, w.rainfall
FROM (SELECT DISTINCT event_id, driver, lap_number, lap_start_time FROM laps) l
ASOF LEFT JOIN weather_samples w ON w.event_id = l.event_id AND w.sample_time <= l.lap_start_time
