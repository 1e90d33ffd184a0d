SELECT *, count(*) - 1 AS extra_copies FROM @log_without_nan GROUP BY ALL HAVING count(*) > 1
