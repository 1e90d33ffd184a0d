SELECT DISTINCT * FROM @log_without_nan WHERE trade_id IS NOT NULL
QUALIFY logged_at = max(logged_at) OVER (PARTITION BY trade_id)
