SELECT c.event_id, c.driver_abbreviation, e.session_date AS race_date, e.location AS circuit_name,
       e.country, w.avg_air_temp, w.avg_humidity, coalesce(w.rainfall, false) AS rainfall
FROM {clean_results} c
LEFT JOIN race_events e ON e.event_id = c.event_id
LEFT JOIN (SELECT event_id, avg(air_temp) AS avg_air_temp, avg(humidity) AS avg_humidity,
                  coalesce(bool_or(rainfall), false) AS rainfall
           FROM weather_samples GROUP BY event_id) w ON w.event_id = c.event_id
