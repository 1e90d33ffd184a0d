SELECT count(*) AS scenarios, avg(portfolio_pnl) AS expected_pnl_usd, median(portfolio_pnl) AS median_pnl_usd,
       @scenario_odds
FROM @scenarios
