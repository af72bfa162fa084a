SELECT event_id, CAST(rank AS INTEGER) AS rank, position, driver_number, abbreviation, team_name, points
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY position ASC NULLS LAST, abbreviation ASC NULLS LAST,
                                          driver_number ASC NULLS LAST) AS rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, driver_number
                                     ORDER BY delivered_at DESC, batch_id DESC) AS rn
        FROM race_results)
    WHERE rn = 1)
WHERE rank <= 10
