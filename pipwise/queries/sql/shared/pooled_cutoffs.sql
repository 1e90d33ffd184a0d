(SELECT *, quantile_cont(portfolio_pnl, 0.05) OVER () AS cutoff_95,
        quantile_cont(portfolio_pnl, 0.01) OVER () AS cutoff_99
 FROM @scenarios)
