SELECT trade_id, date_trunc('second', exit_time) AS exit_time, net AS net_pnl_usd,
       row_number() OVER (ORDER BY @closing_order) AS trade_number
FROM @trades
