SELECT run_id, count(*) AS scenarios, avg(portfolio_pnl) AS expected_pnl_usd, @scenario_odds,
       CASE WHEN count(DISTINCT parallel_shift) > 1 THEN regr_slope(portfolio_pnl, parallel_shift) * 1e-2 END
         AS shift_sensitivity_usd
FROM @scenarios GROUP BY run_id
