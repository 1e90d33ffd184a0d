WITH levels AS (
  SELECT *, unnest([95, 99]) AS confidence_pct, unnest([cutoff_95, cutoff_99]) AS cutoff FROM @run_cutoffs
)
SELECT run_id, confidence_pct, pnl_column AS component, count(*) AS tail_scenarios, -avg(y) AS contribution_usd,
       100 * avg(y) / nullif(avg(portfolio_pnl), 0) AS share_pct
FROM (SELECT *, @each_pnl FROM levels WHERE portfolio_pnl <= cutoff + 1e-9)
WHERE pnl_column <> 'portfolio_pnl' GROUP BY 1, 2, 3
