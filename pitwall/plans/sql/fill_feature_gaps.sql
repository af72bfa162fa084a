WITH base AS (
    SELECT *,
           CASE WHEN n >= 2 AND n = np THEN coalesce(sp, 0.0) ELSE 0.0 END AS performance_trend,
           CASE WHEN n >= 2 AND n = ng THEN coalesce(sg, 0.0) ELSE 0.0 END AS qualifying_trend,
           CAST(coalesce(sum(on_podium) OVER earlier, 0) AS BIGINT) AS circuit_historical_podiums,
           coalesce(avg(finish_position) OVER earlier, 10.0) AS circuit_historical_avg_finish,
           CASE WHEN circuit_name IS NOT NULL THEN
               stddev_samp(finish_position) OVER (PARTITION BY series_id, circuit_name) END AS cd
    FROM (
        SELECT *,
               count(*) OVER w AS n, count(points_scored) OVER w AS np, count(grid_position) OVER w AS ng,
               regr_slope(points_scored, i) OVER w AS sp,
               regr_slope(CAST(grid_position AS DOUBLE), i) OVER w AS sg
        FROM (SELECT *, CAST(row_number() OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST) AS DOUBLE) AS i FROM {entries})
        WINDOW w AS (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
    WINDOW earlier AS (PARTITION BY series_id, driver_abbreviation, circuit_name
                       ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
means AS (SELECT avg(cd) AS m_cd, avg(avg_speed) AS m_as, avg(max_speed) AS m_ms FROM base)
SELECT series_id, year, race_name, driver_abbreviation, performance_trend, qualifying_trend,
       circuit_historical_podiums, circuit_historical_avg_finish,
       coalesce(cd, m_cd) AS circuit_difficulty,
       coalesce(avg_speed, m_as) AS avg_speed,
       coalesce(max_speed, m_ms) AS max_speed
FROM base, means
