count(*) AS scenarios, avg(portfolio_pnl) AS expected_pnl_usd, median(portfolio_pnl) AS median_pnl_usd,
@scenario_odds,
greatest(0, -min(cutoff_95)) AS var_95_usd,
greatest(0, -avg(portfolio_pnl) FILTER (portfolio_pnl <= cutoff_95 + 1e-9)) AS cvar_95_usd,
greatest(0, -min(cutoff_99)) AS var_99_usd,
greatest(0, -avg(portfolio_pnl) FILTER (portfolio_pnl <= cutoff_99 + 1e-9)) AS cvar_99_usd
