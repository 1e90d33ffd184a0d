SELECT *, greatest(0, -cutoff_usd) AS var_usd
FROM (SELECT run_id, unnest([90, 95, 99]) AS confidence_pct,
             unnest(quantile_cont(portfolio_pnl, [0.1, 0.05, 0.01])) AS cutoff_usd
      FROM @scenarios GROUP BY run_id)
