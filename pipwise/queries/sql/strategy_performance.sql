SELECT (row_number() OVER (ORDER BY round(sum(net), 2) DESC, strategy_name))::INTEGER AS position, strategy_name,
       @scorecard
FROM @trades WHERE strategy_name IS NOT NULL GROUP BY strategy_name
