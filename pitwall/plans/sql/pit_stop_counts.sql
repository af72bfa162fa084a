SELECT event_id, driver, num_pit_stops FROM {lap_stats}
