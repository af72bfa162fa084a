SELECT c.event_id, c.driver_abbreviation, c.finish_position, s.avg_lap_time, s.total_laps_completed
FROM {clean_results} c
JOIN {lap_stats} s ON s.event_id = c.event_id AND s.driver = c.driver_abbreviation
