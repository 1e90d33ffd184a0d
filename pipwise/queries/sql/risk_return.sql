WITH points AS (SELECT vol_shock AS x, portfolio_pnl, 20 AS bins FROM @scenarios)
SELECT bin_number, left_edge, right_edge, count(x) AS scenarios, avg(portfolio_pnl) AS average_pnl_usd,
       min(portfolio_pnl) AS min_pnl_usd, max(portfolio_pnl) AS max_pnl_usd
FROM @binned_points GROUP BY 1, 2, 3
