WITH f AS (
    SELECT *,
           sum(on_podium) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rp5,
           avg(points_scored) OVER (PARTITION BY series_id, driver_abbreviation ORDER BY race_date ASC NULLS LAST, race_name ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ra5
    FROM {entries}),
season AS (
    SELECT series_id, driver_abbreviation, CAST(sum(on_podium) AS BIGINT) AS season_podiums,
           CAST(arg_max(rp5, (race_date, race_name)) FILTER (WHERE rp5 IS NOT NULL) AS BIGINT) AS recent_podiums_5,
           arg_max(ra5, (race_date, race_name)) FILTER (WHERE ra5 IS NOT NULL) AS recent_points_avg_5
    FROM f WHERE year = 2025 GROUP BY series_id, driver_abbreviation),
career AS (SELECT series_id, driver_abbreviation, round_even(avg(on_podium), 2) AS career_podium_rate
           FROM f GROUP BY series_id, driver_abbreviation)
SELECT * FROM (
    SELECT s.series_id, s.driver_abbreviation, s.season_podiums, s.recent_podiums_5, s.recent_points_avg_5,
           c.career_podium_rate,
           CAST(row_number() OVER (PARTITION BY s.series_id ORDER BY s.season_podiums DESC, s.driver_abbreviation) AS INTEGER) AS rank
    FROM season s JOIN career c USING (series_id, driver_abbreviation))
WHERE rank <= 10
