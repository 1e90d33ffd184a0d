(SELECT *, quantile_cont(portfolio_pnl, 0.05) OVER (PARTITION BY run_id) AS cutoff_95,
        quantile_cont(portfolio_pnl, 0.01) OVER (PARTITION BY run_id) AS cutoff_99
 FROM @scenarios)
