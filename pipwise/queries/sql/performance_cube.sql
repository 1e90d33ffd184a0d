SELECT pair_name, signal_type, exit_month, @scorecard
FROM (SELECT *, date_trunc('month', exit_time)::DATE AS exit_month FROM @trades)
GROUP BY CUBE (pair_name, signal_type, exit_month)
HAVING count(*) > 0 AND (grouping(signal_type) = 1 OR signal_type IS NOT NULL)
   AND (grouping(exit_month) = 1 OR exit_month IS NOT NULL)
