@outcomes,
100e0 * count(*) FILTER (net > 0) / count(*) AS win_rate_pct,
@usd_totals,
avg(net) AS average_trade_usd, max(net) AS best_trade_usd, min(net) AS worst_trade_usd,
@profit_factor AS profit_factor
