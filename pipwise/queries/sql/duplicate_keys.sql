SELECT trade_id, count(*) AS row_count, count(*) - 1 AS extra_rows, count(DISTINCT logged) AS versions,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM @log_without_nan AS logged GROUP BY trade_id HAVING count(*) > 1
