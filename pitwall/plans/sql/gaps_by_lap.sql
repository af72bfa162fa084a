WITH ends AS (
    SELECT a.event_id, a.driver, a.lap_number,
           coalesce(a.lap_start_time + to_milliseconds(a.lap_time_ms), b.lap_start_time) AS finish
    FROM {race_laps} a LEFT JOIN {race_laps} b ON b.event_id = a.event_id AND b.driver = a.driver AND b.lap_number = a.lap_number + 1
),
placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_id, lap_number ORDER BY finish, driver) AS INTEGER) AS race_position
    FROM ends WHERE finish IS NOT NULL
)
SELECT p.event_id, p.driver, p.lap_number, p.race_position,
       epoch_us(p.finish - first.finish) / 1e6 AS gap_to_leader, epoch_us(p.finish - ahead.finish) / 1e6 AS gap_ahead,
       (SELECT count(*) FROM placed own JOIN placed other ON other.event_id = own.event_id AND other.lap_number = own.lap_number
                        JOIN placed now ON now.event_id = other.event_id AND now.driver = other.driver AND now.lap_number = p.lap_number
        WHERE own.event_id = p.event_id AND own.driver = p.driver AND own.lap_number = p.lap_number - 1
              AND other.race_position < own.race_position AND now.race_position > p.race_position) AS overtakes
FROM placed p
JOIN placed first ON first.event_id = p.event_id AND first.lap_number = p.lap_number AND first.race_position = 1
LEFT JOIN placed ahead ON ahead.event_id = p.event_id AND ahead.lap_number = p.lap_number AND ahead.race_position = p.race_position - 1
