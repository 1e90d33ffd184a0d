stddev_samp(portfolio_pnl) AS volatility_usd,
100 * avg((portfolio_pnl < 0)::INTEGER) AS loss_probability_pct,
100 * avg((portfolio_pnl > 0)::INTEGER) AS profit_probability_pct,
min(portfolio_pnl) AS worst_pnl_usd, max(portfolio_pnl) AS best_pnl_usd
