SELECT count(*) FILTER (is_overlap) AS overlap_trades, count(*) FILTER (NOT is_overlap) AS other_trades,
       avg(net) FILTER (is_overlap) AS overlap_mean_usd, avg(net) FILTER (NOT is_overlap) AS other_mean_usd,
       overlap_mean_usd - other_mean_usd AS premium_usd,
       100 * premium_usd / nullif(abs(other_mean_usd), 0) AS premium_pct
FROM @tagged_trades
