SELECT event_id, avg(air_temp) AS avg_air_temp, avg(humidity) AS avg_humidity,
       coalesce(bool_or(rainfall), false) AS rainfall
FROM weather_samples GROUP BY event_id
