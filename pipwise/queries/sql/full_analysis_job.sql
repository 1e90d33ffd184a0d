SELECT (SELECT count(*) FROM trade_log) + (SELECT count(*) FROM price_bars) + (SELECT count(*) FROM risk_scenarios)
         AS audited_rows,
       count(*) AS normalized_trades, coalesce(sum(net), 0) AS total_net_pnl_usd,
       count(DISTINCT pair_name) AS pair_rows,
       count(DISTINCT strategy_name) FILTER (strategy_name NOT IN @missing_markers) AS strategy_rows,
       count(*) + 1 AS equity_curve_rows,
       (SELECT count(*) FROM @scenarios) AS scenarios,
       (SELECT greatest(0, -quantile_cont(portfolio_pnl, 0.05)) FROM @scenarios HAVING count(*) > 0) AS var_95_usd
FROM @trades
