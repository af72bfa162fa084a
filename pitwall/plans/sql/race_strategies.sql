WITH named AS (
    SELECT event_id, driver, stint, compound, count(*) AS n FROM {race_laps}
    WHERE compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') GROUP BY ALL
),
main AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY event_id, driver, stint ORDER BY n DESC, compound) = 1),
stints AS (
    SELECT event_id, driver, string_agg(coalesce(m.compound, 'UNKNOWN'), '-' ORDER BY stint) AS strategy
    FROM (SELECT DISTINCT event_id, driver, stint FROM {race_laps}) s LEFT JOIN main m USING (event_id, driver, stint) GROUP BY ALL
),
around AS (
    SELECT l.event_id, l.driver, l.lap_time_ms AS own, n.lap_time_ms AS next, l.pit_in_ms IS NOT NULL AS stop, p.pit_in_ms IS NOT NULL AS after
    FROM {race_laps} l
    LEFT JOIN {race_laps} n ON n.event_id = l.event_id AND n.driver = l.driver AND n.lap_number = l.lap_number + 1
    LEFT JOIN {race_laps} p ON p.event_id = l.event_id AND p.driver = l.driver AND p.lap_number = l.lap_number - 1
),
medians AS (SELECT event_id, driver, median(own) FILTER (NOT stop AND NOT after) AS m, count_if(stop) AS stops FROM around GROUP BY ALL),
losses AS (SELECT a.event_id, a.driver, sum(a.own + a.next - 2 * m.m) / 1000.0 AS loss
           FROM around a JOIN medians m USING (event_id, driver) WHERE a.stop GROUP BY ALL)
SELECT e.series_id, e.year, e.race_name, e.driver_abbreviation, s.strategy, m.stops, l.loss AS stop_loss_seconds,
       CASE WHEN e.grid_position NOT IN (0, 99) AND e.finish_position <> 99 THEN e.grid_position - e.finish_position END AS places_gained
FROM {entries} e JOIN race_events r ON r.series_id = e.series_id AND r.year = e.year AND r.event_name = e.race_name
JOIN stints s ON s.event_id = r.event_id AND s.driver = e.driver_abbreviation
JOIN medians m ON m.event_id = r.event_id AND m.driver = e.driver_abbreviation
LEFT JOIN losses l ON l.event_id = r.event_id AND l.driver = e.driver_abbreviation
