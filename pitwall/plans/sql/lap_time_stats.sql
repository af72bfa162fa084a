SELECT event_id, driver, avg_lap_time, fastest_lap_time, slowest_lap_time, lap_time_std,
       lap_time_variance, lap_time_range, total_laps_completed
FROM {lap_stats}
