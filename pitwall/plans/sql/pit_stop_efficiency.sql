SELECT series_id, year, race_name, driver_abbreviation,
       1.0 / (num_pit_stops + 1) AS pit_stop_efficiency
FROM {entries}
