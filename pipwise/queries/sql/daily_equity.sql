WITH exits AS (SELECT pair_name, exit_time::DATE AS exit_date, net FROM @trades WHERE exit_time IS NOT NULL),
calendar AS (
  SELECT pair_name, unnest(generate_series(min(exit_date), max(exit_date), INTERVAL 1 DAY))::DATE AS exit_date
  FROM exits GROUP BY pair_name
), days AS (
  SELECT pair_name, exit_date, count(net) AS trades, coalesce(sum(net), 0) AS net_pnl_usd,
         sum(sum(net)) OVER (PARTITION BY pair_name ORDER BY exit_date) AS cumulative_net_pnl_usd
  FROM calendar LEFT JOIN exits USING (pair_name, exit_date) GROUP BY pair_name, exit_date
)
SELECT *, greatest(0, max(cumulative_net_pnl_usd) OVER (PARTITION BY pair_name ORDER BY exit_date)) AS running_peak_usd,
       cumulative_net_pnl_usd - running_peak_usd AS drawdown_usd
FROM days
