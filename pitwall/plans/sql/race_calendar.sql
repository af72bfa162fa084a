SELECT series_id, year, race_name, race_date, entries, race_number FROM {calendar}
