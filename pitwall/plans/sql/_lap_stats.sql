SELECT event_id, driver,
       avg(lap_time_ms) / 1000.0 AS avg_lap_time,
       min(lap_time_ms) / 1000.0 AS fastest_lap_time,
       max(lap_time_ms) / 1000.0 AS slowest_lap_time,
       stddev_samp(lap_time_ms) / 1000.0 AS lap_time_std,
       CASE WHEN avg(lap_time_ms) <= 0 THEN 0.0
            ELSE (stddev_samp(lap_time_ms) / 1000.0) / (avg(lap_time_ms) / 1000.0) END AS lap_time_variance,
       max(lap_time_ms) / 1000.0 - min(lap_time_ms) / 1000.0 AS lap_time_range,
       count(*) AS total_laps_completed,
       count(pit_in_ms) AS num_pit_stops,
       count_if(compound = 'SOFT') AS soft_tire_laps,
       count_if(compound = 'MEDIUM') AS medium_tire_laps,
       count_if(compound = 'HARD') AS hard_tire_laps,
       count_if(compound = 'INTERMEDIATE') AS intermediate_tire_laps,
       count_if(compound = 'WET') AS wet_tire_laps,
       avg(speed_i1) AS avg_speed,
       max(speed_i1) AS max_speed
FROM (SELECT DISTINCT event_id, driver, lap_number, lap_time_ms, compound, pit_in_ms, speed_i1
      FROM laps WHERE lap_time_ms IS NOT NULL)
GROUP BY event_id, driver
