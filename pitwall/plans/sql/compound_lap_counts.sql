SELECT event_id, driver, soft_tire_laps, medium_tire_laps, hard_tire_laps,
       intermediate_tire_laps, wet_tire_laps
FROM {lap_stats}
