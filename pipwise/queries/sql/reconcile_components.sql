SELECT run_id, count(*) AS scenarios, max(gap) AS max_gap_usd, count(*) FILTER (gap > 1e-2) AS breaches,
       CASE WHEN max(gap) <= 1e-2 THEN 'PASSED' ELSE 'WARNING' END AS status
FROM (SELECT run_id, abs(portfolio_pnl - (eurusd_pnl + usdjpy_pnl + gbpusd_pnl)) AS gap FROM @scenarios)
GROUP BY run_id
