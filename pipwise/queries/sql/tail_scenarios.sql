SELECT run_id, scenario_id, parallel_shift, vol_shock, corr_shock, portfolio_pnl, cutoff_95 AS cutoff_usd,
       portfolio_pnl <= cutoff_99 + 1e-9 AS in_worst_1pct
FROM @run_cutoffs WHERE portfolio_pnl <= cutoff_95 + 1e-9
