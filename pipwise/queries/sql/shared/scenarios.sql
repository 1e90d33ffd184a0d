(SELECT * FROM risk_scenarios
 WHERE isfinite(parallel_shift) AND isfinite(vol_shock) AND isfinite(corr_shock)
   AND isfinite(eurusd_pnl) AND isfinite(usdjpy_pnl) AND isfinite(gbpusd_pnl) AND isfinite(portfolio_pnl))
