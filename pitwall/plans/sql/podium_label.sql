SELECT event_id, abbreviation AS driver_abbreviation,
       CAST(coalesce(CAST(position AS INTEGER), 99) AS INTEGER) AS finish_position,
       CAST(CASE WHEN coalesce(CAST(position AS INTEGER), 99) <= 3 THEN 1 ELSE 0 END AS INTEGER) AS on_podium
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, driver_number
                                 ORDER BY delivered_at DESC, batch_id DESC) AS rn
    FROM race_results)
WHERE rn = 1 AND abbreviation IS NOT NULL
