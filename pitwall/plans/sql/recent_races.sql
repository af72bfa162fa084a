SELECT series_id, race_name, race_date, winner FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY race_date DESC NULLS LAST, race_name DESC) AS k
    FROM {winners})
WHERE k <= 5
