SELECT run_id, risk_factor, pnl_column, r AS correlation, r * r AS r_squared, slope * 1e-2 AS sensitivity_per_1pct_usd,
       intercept AS intercept_usd
FROM (SELECT run_id, risk_factor, pnl_column, @line_fit FROM (SELECT *, @each_pnl FROM @shocks) GROUP BY 1, 2, 3)
