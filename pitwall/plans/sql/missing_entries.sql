WITH races AS (
    SELECT event_id, series_id, year, event_name AS race_name FROM race_events
    WHERE event_format IS DISTINCT FROM 'testing' AND NOT contains(lower(event_name), 'test')
),
cars AS (SELECT event_id, driver_number FROM race_results UNION SELECT event_id, driver_number FROM laps)
SELECT r.*, c.driver_number,
       CASE WHEN NOT EXISTS (FROM race_results x WHERE x.event_id = c.event_id AND x.driver_number = c.driver_number) THEN 'no_result'
            WHEN NOT EXISTS (FROM race_results x WHERE x.event_id = c.event_id AND x.driver_number = c.driver_number AND x.abbreviation IS NOT NULL) THEN 'no_driver_code'
            WHEN NOT EXISTS (FROM race_results x JOIN laps l ON l.event_id = x.event_id AND l.driver = x.abbreviation
                             WHERE x.event_id = c.event_id AND x.driver_number = c.driver_number) THEN 'no_laps'
            WHEN NOT EXISTS (FROM race_results x JOIN laps l ON l.event_id = x.event_id AND l.driver = x.abbreviation AND l.lap_time_ms IS NOT NULL
                             WHERE x.event_id = c.event_id AND x.driver_number = c.driver_number) THEN 'no_timed_lap'
            ELSE 'other' END AS reason,
       (SELECT count(DISTINCT (l.driver, l.lap_number)) FROM laps l
        WHERE l.event_id = c.event_id AND l.driver_number = c.driver_number AND l.lap_time_ms IS NOT NULL) AS timed_laps
FROM cars c JOIN races r ON r.event_id = c.event_id
WHERE NOT EXISTS (FROM {entries} e WHERE e.series_id = r.series_id AND e.year = r.year AND e.race_name = r.race_name AND e.driver_number = c.driver_number)
