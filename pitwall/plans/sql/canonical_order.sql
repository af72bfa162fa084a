SELECT row_number() OVER (ORDER BY series_id, year, race_date ASC NULLS LAST, race_name, driver_abbreviation) AS row_number,
       series_id, year, race_name, driver_abbreviation
FROM {entries}
