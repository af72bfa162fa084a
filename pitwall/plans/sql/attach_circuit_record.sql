WITH e AS (SELECT * FROM {entries}),
active AS (SELECT DISTINCT series_id, driver_abbreviation FROM e WHERE year = 2025),
rec AS (SELECT series_id, driver_abbreviation, CAST(sum(on_podium) AS BIGINT) AS podiums,
               avg(finish_position) AS avg_finish, count(*) AS starts
        FROM e WHERE regexp_matches(circuit_name, 'ville', 'i') GROUP BY series_id, driver_abbreviation)
SELECT a.series_id, a.driver_abbreviation, coalesce(r.podiums, 0) AS podiums,
       coalesce(r.avg_finish, 10.0) AS avg_finish, coalesce(r.starts, 0) AS starts
FROM active a LEFT JOIN rec r ON r.series_id = a.series_id AND r.driver_abbreviation = a.driver_abbreviation
