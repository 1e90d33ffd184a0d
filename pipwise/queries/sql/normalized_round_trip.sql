SELECT trade_id, pair_name, CASE WHEN strategy_name NOT IN @missing_markers THEN strategy_name END AS strategy_name,
       date_trunc('second', exit_time) AS exit_time, gross AS gross_pnl_usd, commission AS commission_usd,
       net AS net_pnl_usd
FROM @trades
