SELECT run_id, 97.5::DOUBLE AS confidence_pct, count(*) AS tail_scenarios, greatest(0, -avg(portfolio_pnl)) AS cvar_usd
FROM (SELECT * FROM @scenarios
      QUALIFY portfolio_pnl <= quantile_cont(portfolio_pnl, 0.025) OVER (PARTITION BY run_id) + 1e-9)
GROUP BY run_id
