coalesce(sum(net), 0) AS total_net_pnl_usd, avg(net) AS average_net_pnl_usd, median(net) AS median_net_pnl_usd,
max(net) AS best_trade_usd, min(net) AS worst_trade_usd,
coalesce(sum(net) FILTER (net > 0), 0) AS winning_pnl_usd, coalesce(sum(-net) FILTER (net < 0), 0) AS losing_pnl_usd
