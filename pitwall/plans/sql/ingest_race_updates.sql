SELECT e.* FROM {entries} e
WHERE EXISTS (SELECT 1 FROM race_manifests m JOIN race_events v ON v.event_id = m.event_id
              WHERE v.series_id = e.series_id AND v.year = e.year AND v.event_name = e.race_name)
