SELECT strategy_name, @scorecard FROM @trades WHERE strategy_name IS NOT NULL GROUP BY strategy_name
