SELECT strategy_name, signal_type, @scorecard
FROM @trades WHERE strategy_name IS NOT NULL AND signal_type IS NOT NULL GROUP BY strategy_name, signal_type
