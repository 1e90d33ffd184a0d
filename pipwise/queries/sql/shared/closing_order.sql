date_trunc('second', exit_time) NULLS LAST, trade_id NULLS LAST, net
