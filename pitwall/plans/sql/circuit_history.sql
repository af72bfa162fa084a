SELECT series_id, year, race_name, driver_abbreviation,
       CAST(coalesce(sum(on_podium) OVER earlier, 0) AS BIGINT) AS circuit_historical_podiums,
       coalesce(avg(finish_position) OVER earlier, 10.0) AS circuit_historical_avg_finish,
       CAST(row_number() OVER w - 1 AS INTEGER) AS circuit_experience
FROM {entries}
WHERE circuit_name IS NOT NULL
WINDOW w AS (PARTITION BY series_id, driver_abbreviation, circuit_name
             ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST),
       earlier AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
