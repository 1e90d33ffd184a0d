WITH days AS (
  SELECT pair_name, exit_time::DATE AS exit_date, sum(net) AS net_pnl_usd
  FROM @trades WHERE exit_time IS NOT NULL GROUP BY 1, 2
)
SELECT *, greatest(0, -quantile_cont(net_pnl_usd, 0.05) OVER earlier) AS var_95_usd,
       round(net_pnl_usd, 2) < round(-var_95_usd, 2) AS is_breach
FROM days
WINDOW earlier AS (PARTITION BY pair_name ORDER BY exit_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20
