SELECT is_overlap, @scorecard FROM @tagged_trades WHERE exit_time IS NOT NULL GROUP BY is_overlap
