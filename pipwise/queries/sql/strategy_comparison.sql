SELECT (rank() OVER (ORDER BY round(sum(net), 2) DESC))::INTEGER AS net_rank, strategy_name, @scorecard
FROM @trades WHERE strategy_name IS NOT NULL AND signal_type IN ('STRONG_BUY', 'STRONG_SELL') GROUP BY strategy_name
