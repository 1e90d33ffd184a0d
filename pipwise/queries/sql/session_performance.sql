SELECT (rank() OVER (ORDER BY round(sum(net), 2) DESC))::INTEGER AS net_rank, session_name, @scorecard
FROM @tagged_trades WHERE session_name IS NOT NULL GROUP BY session_name
