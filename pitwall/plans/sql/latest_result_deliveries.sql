SELECT event_id, driver_number, abbreviation, team_name, position, points, batch_id, delivered_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, driver_number
                                 ORDER BY delivered_at DESC, batch_id DESC) AS rn
    FROM race_results)
WHERE rn = 1
