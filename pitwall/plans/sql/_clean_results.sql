SELECT event_id, abbreviation AS driver_abbreviation, driver_number, team_name,
       CAST(coalesce(CAST(grid_position AS INTEGER), 99) AS INTEGER) AS grid_position,
       CAST(coalesce(CAST(position AS INTEGER), 99) AS INTEGER) AS finish_position,
       points AS points_scored
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, driver_number
                                 ORDER BY delivered_at DESC, batch_id DESC) AS rn
    FROM race_results)
WHERE rn = 1 AND abbreviation IS NOT NULL
