SELECT * FROM {winners}
