-- One row per driver per race (entries table), built from the raw feeds.
WITH races AS (
    SELECT event_id, series_id, year, event_name AS race_name, session_date AS race_date,
           location AS circuit_name, country
    FROM race_events
    WHERE event_format IS DISTINCT FROM 'testing' AND NOT contains(lower(event_name), 'test')
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, abbreviation
                                     ORDER BY delivered_at DESC, batch_id DESC) AS rn
        FROM race_results WHERE abbreviation IS NOT NULL)
    WHERE rn = 1
),
laps_once AS (
    SELECT DISTINCT event_id, driver, lap_number, lap_time_ms, compound, pit_in_ms, speed_i1
    FROM laps WHERE lap_time_ms IS NOT NULL
),
lap_stats AS (
    SELECT event_id, driver,
           avg(lap_time_ms) / 1000.0 AS avg_lap_time,
           min(lap_time_ms) / 1000.0 AS fastest_lap_time,
           max(lap_time_ms) / 1000.0 AS slowest_lap_time,
           stddev_samp(lap_time_ms) / 1000.0 AS lap_time_std,
           count(pit_in_ms) AS num_pit_stops,
           count(*) AS total_laps_completed,
           count_if(compound = 'SOFT') AS soft_tire_laps,
           count_if(compound = 'MEDIUM') AS medium_tire_laps,
           count_if(compound = 'HARD') AS hard_tire_laps,
           count_if(compound = 'INTERMEDIATE') AS intermediate_tire_laps,
           count_if(compound = 'WET') AS wet_tire_laps,
           avg(speed_i1) AS avg_speed,
           max(speed_i1) AS max_speed
    FROM laps_once GROUP BY event_id, driver
),
weather AS (
    SELECT event_id, avg(air_temp) AS avg_air_temp, avg(humidity) AS avg_humidity,
           coalesce(bool_or(rainfall), false) AS rainfall
    FROM weather_samples GROUP BY event_id
)
SELECT r.series_id, r.year, r.race_name, r.race_date, r.circuit_name, r.country,
       l.abbreviation AS driver_abbreviation, l.driver_number, l.team_name,
       CAST(coalesce(CAST(l.grid_position AS INTEGER), 99) AS INTEGER) AS grid_position,
       CAST(coalesce(CAST(l.position AS INTEGER), 99) AS INTEGER) AS finish_position,
       CAST(CASE WHEN coalesce(CAST(l.position AS INTEGER), 99) <= 3 THEN 1 ELSE 0 END AS INTEGER) AS on_podium,
       l.points AS points_scored,
       s.avg_lap_time, s.fastest_lap_time, s.slowest_lap_time, s.lap_time_std,
       CASE WHEN s.avg_lap_time <= 0 THEN 0.0 ELSE s.lap_time_std / s.avg_lap_time END AS lap_time_variance,
       s.slowest_lap_time - s.fastest_lap_time AS lap_time_range,
       s.num_pit_stops, s.total_laps_completed, s.soft_tire_laps, s.medium_tire_laps,
       s.hard_tire_laps, s.intermediate_tire_laps, s.wet_tire_laps, s.avg_speed, s.max_speed,
       w.avg_air_temp, w.avg_humidity, coalesce(w.rainfall, false) AS rainfall
FROM latest l
JOIN lap_stats s ON s.event_id = l.event_id AND s.driver = l.abbreviation
JOIN races r ON r.event_id = l.event_id
LEFT JOIN weather w ON w.event_id = l.event_id
