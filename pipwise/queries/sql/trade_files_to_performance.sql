SELECT pair_name, @scorecard FROM @file_trades GROUP BY pair_name
