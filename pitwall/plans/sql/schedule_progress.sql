WITH c AS (SELECT series_id, year, count(*) AS events,
                  count_if(event_date < TIMESTAMP '2025-10-20 00:00:00') AS held
           FROM race_events GROUP BY series_id, year),
     l AS (SELECT series_id, year, string_agg(event_name, ', ' ORDER BY event_date, event_name) AS last_held
           FROM (SELECT *, row_number() OVER (PARTITION BY series_id, year ORDER BY event_date DESC, event_name DESC) AS k
                 FROM race_events WHERE event_date < TIMESTAMP '2025-10-20 00:00:00')
           WHERE k <= 3 GROUP BY series_id, year)
SELECT c.series_id, c.year, c.events, c.held, l.last_held
FROM c LEFT JOIN l ON l.series_id = c.series_id AND l.year = c.year
