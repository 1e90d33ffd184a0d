WITH points AS (
  SELECT @line_fit, min(x) AS low, max(x) AS high, unnest(range(200))::INTEGER AS point_number
  FROM (SELECT parallel_shift AS x, portfolio_pnl AS y FROM @scenarios)
)
SELECT point_number, low + (high - low) * point_number / 199 AS parallel_shift,
       intercept + slope * parallel_shift AS fitted_pnl_usd, r AS correlation, r * r AS r_squared,
       slope * 1e-2 AS sensitivity_per_1pct_usd
FROM points WHERE low < high
