SELECT exit_time::DATE AS exit_date, pair_name, @outcomes, @usd_totals
FROM @trades WHERE exit_time IS NOT NULL GROUP BY 1, 2
