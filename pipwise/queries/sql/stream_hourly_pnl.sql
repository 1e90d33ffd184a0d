SELECT date_trunc('hour', exit_time) AS window_start, pair_name, session_name, is_overlap, count(*) AS trades,
       count(*) FILTER (net > 0) AS winning_trades, sum(net) AS net_pnl_usd
FROM @tagged_trades WHERE exit_time IS NOT NULL GROUP BY 1, 2, 3, 4
