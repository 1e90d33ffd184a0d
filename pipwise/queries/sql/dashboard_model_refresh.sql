SELECT 'trades' AS model_table, coalesce(strftime(exit_time, '%Y-%m'), 'none') AS period, count(*) AS row_count,
       sum(net) AS control_total
FROM @trades GROUP BY 2
UNION ALL
SELECT 'prices', strftime(bar_time, '%Y-%m'), count(*), sum(volume) FROM @bars GROUP BY 2
UNION ALL
SELECT 'scenarios', 'none', count(*), sum(portfolio_pnl) FROM @scenarios HAVING count(*) > 0
UNION ALL
SELECT 'time_dimension', 'none', 24, NULL
