WITH e AS (SELECT * FROM {entries}),
m AS (SELECT median(avg_speed) a, median(max_speed) b, median(avg_air_temp) c, median(avg_humidity) d,
             median(lap_time_std) f, median(lap_time_variance) g FROM e)
SELECT series_id, year, race_name, driver_abbreviation,
       coalesce(avg_speed, coalesce(a, 0.0)) AS avg_speed, coalesce(max_speed, coalesce(b, 0.0)) AS max_speed,
       coalesce(avg_air_temp, coalesce(c, 0.0)) AS avg_air_temp, coalesce(avg_humidity, coalesce(d, 0.0)) AS avg_humidity,
       coalesce(lap_time_std, coalesce(f, 0.0)) AS lap_time_std,
       coalesce(lap_time_variance, coalesce(g, 0.0)) AS lap_time_variance
FROM e, m
