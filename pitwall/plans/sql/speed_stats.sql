SELECT event_id, driver, avg_speed, max_speed FROM {lap_stats}
