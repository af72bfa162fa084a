WITH counts AS (
    SELECT series_id, event_id, driver, stint, compound, count(*) AS n FROM {race_laps}
    WHERE compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') GROUP BY ALL
),
compounds AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY event_id, driver, stint ORDER BY n DESC, compound) = 1),
stints AS (
    SELECT c.series_id, c.compound, l.stint_laps, l.stopped
    FROM compounds c JOIN (SELECT event_id, driver, stint, count(*) AS stint_laps, count(pit_in_ms) > 0 AS stopped
                           FROM {race_laps} GROUP BY ALL) l USING (event_id, driver, stint)
),
ends AS (
    SELECT s.series_id, s.compound, s.stint_laps, count(*) FILTER (s.stopped) AS ended,
           (SELECT count(*) FROM stints o WHERE o.series_id = s.series_id AND o.compound = s.compound AND o.stint_laps >= s.stint_laps) AS at_risk
    FROM stints s GROUP BY s.series_id, s.compound, s.stint_laps HAVING count(*) FILTER (s.stopped) > 0
)
SELECT series_id, compound, stint_laps, at_risk, ended,
       (SELECT product(1 - o.ended / o.at_risk) FROM ends o
        WHERE o.series_id = e.series_id AND o.compound = e.compound AND o.stint_laps <= e.stint_laps) AS survival
FROM ends e
