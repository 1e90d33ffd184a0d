(SELECT hour_of_day::INTEGER AS hour_of_day,
        first(session_name ORDER BY (hour_of_day - open_hour + 24) % 24, session_name) AS session_name,
        count(session_name) > 1 AS is_overlap
 FROM range(24) AS clock(hour_of_day)
 LEFT JOIN session_hours ON CASE WHEN open_hour <= close_hour THEN hour_of_day >= open_hour AND hour_of_day < close_hour
                                 ELSE hour_of_day >= open_hour OR hour_of_day < close_hour END
 GROUP BY 1)
