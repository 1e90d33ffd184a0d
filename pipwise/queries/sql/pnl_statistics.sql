SELECT strategy_name, @outcomes, count(*) FILTER (net = 0) AS breakeven_trades, @profit_statistics
FROM @trades WHERE strategy_name IS NOT NULL GROUP BY strategy_name
