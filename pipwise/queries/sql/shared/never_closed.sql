(is_open AND NOT EXISTS (FROM trade_log AS closed WHERE closed.trade_id = logged.trade_id AND NOT closed.is_open))
