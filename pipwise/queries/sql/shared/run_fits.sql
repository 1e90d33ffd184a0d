(SELECT run_id, risk_factor, count(*) AS scenarios, @line_fit
 FROM (SELECT *, portfolio_pnl AS y FROM @shocks) GROUP BY run_id, risk_factor)
