SELECT * FROM {entries}
