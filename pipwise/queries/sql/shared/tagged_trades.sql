(SELECT * FROM @trades AS trades LEFT JOIN @hours AS hours ON hour(exit_time) = hour_of_day)
