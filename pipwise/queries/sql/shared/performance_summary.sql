@outcomes, count(*) FILTER (net = 0) AS breakeven_trades,
coalesce(100 * avg((net > 0)::INTEGER), 0) AS win_rate_pct,
coalesce(sum(gross), 0) AS total_gross_pnl_usd, coalesce(sum(commission), 0) AS total_commission_usd,
@profit_statistics,
@profit_factor AS profit_factor, coalesce(max(peak - equity), 0) AS max_drawdown_usd
