SELECT trade_id, pair_name, strategy_name, direction, date_trunc('second', exit_time) AS exit_time, logged_at,
       gross AS gross_pnl_usd, commission AS commission_usd, net AS net_pnl_usd
FROM @trades
