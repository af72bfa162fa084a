WITH races AS (
    SELECT event_id, series_id, year, event_name AS race_name FROM race_events
    WHERE event_format IS DISTINCT FROM 'testing' AND NOT contains(lower(event_name), 'test')),
built AS (SELECT series_id, year, race_name, count(*) AS n FROM {entries} GROUP BY ALL),
per_race AS (
    SELECT r.series_id, r.year, r.race_name,
           CASE WHEN NOT EXISTS (SELECT 1 FROM race_results x WHERE x.event_id = r.event_id) THEN 'FAILED'
                WHEN coalesce(b.n, 0) = 0 THEN 'NO_DATA' ELSE 'SUCCESS' END AS status,
           CAST(coalesce(b.n, 0) AS BIGINT) AS drivers
    FROM races r LEFT JOIN built b ON b.series_id = r.series_id AND b.year = r.year AND b.race_name = r.race_name)
SELECT series_id, year, race_name, status, drivers, CAST(1 AS BIGINT) AS races,
       CAST(CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END AS BIGINT) AS succeeded
FROM per_race
UNION ALL
SELECT series_id, year, NULL, NULL, sum(drivers), count(*), count_if(status = 'SUCCESS')
FROM per_race GROUP BY series_id, year
UNION ALL
SELECT NULL, NULL, NULL, NULL, sum(drivers), count(*), count_if(status = 'SUCCESS') FROM per_race
