-- Laps of races that are not tests, each once.
SELECT DISTINCT e.series_id, l.event_id, l.driver, l.lap_number, l.lap_time_ms, l.lap_start_time, l.stint, l.compound, l.pit_in_ms
FROM laps l JOIN race_events e ON e.event_id = l.event_id
WHERE e.event_format IS DISTINCT FROM 'testing' AND NOT contains(lower(e.event_name), 'test')
