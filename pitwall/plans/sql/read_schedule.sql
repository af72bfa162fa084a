SELECT event_id, series_id, year, event_name, event_format, event_date, session_date,
       location, country
FROM race_events
