SELECT event_id, series_id, year, event_name, event_date
FROM race_events
WHERE (event_date IS NULL OR event_date <= TIMESTAMP '2025-10-20 00:00:00')
  AND event_format IS DISTINCT FROM 'testing'
  AND NOT contains(lower(event_name), 'test')
