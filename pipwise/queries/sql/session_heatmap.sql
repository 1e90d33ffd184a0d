SELECT hour_of_day, session_name, is_overlap, count(net) AS trades, coalesce(sum(net), 0) AS net_pnl_usd
FROM @hours AS hours LEFT JOIN @trades AS exits ON hour(exit_time) = hour_of_day GROUP BY 1, 2, 3
