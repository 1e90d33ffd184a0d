WITH profits AS (SELECT @each_pnl FROM @scenarios),
cutoffs AS (
  SELECT pnl_column, unnest([95, 99]) AS confidence_pct, unnest(quantile_cont(y, [0.05, 0.01])) AS cutoff_usd
  FROM profits GROUP BY pnl_column
)
SELECT pnl_column, confidence_pct, cutoff_usd, count(*) AS tail_scenarios, greatest(0, -cutoff_usd) AS var_usd,
       greatest(0, -avg(y)) AS cvar_usd
FROM cutoffs JOIN profits USING (pnl_column) WHERE y <= cutoff_usd + 1e-9 GROUP BY 1, 2, 3
