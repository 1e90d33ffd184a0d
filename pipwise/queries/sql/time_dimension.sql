SELECT hour_of_day AS time_key, * FROM @hours
