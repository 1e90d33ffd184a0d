(SELECT *
 FROM (SELECT unnest(['ParallelShift', 'VolShock', 'CorrShock']) AS risk_factor)
 LEFT JOIN (SELECT risk_factor, @line_fit FROM (SELECT *, portfolio_pnl AS y FROM @shocks) GROUP BY risk_factor)
 USING (risk_factor))
