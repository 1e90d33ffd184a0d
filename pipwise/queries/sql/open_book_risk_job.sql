WITH held AS (
  SELECT pair_name, sum(if(direction = 'LONG', position_size, -position_size)) AS size
  FROM @positions WHERE never_closed GROUP BY 1
), closes AS (
  SELECT pair_name, bar_time, last(close_price ORDER BY received_at, close_price) AS close_price
  FROM @bars WHERE close_price > 0 AND pair_name IN @pairs GROUP BY ALL
), profits AS (
  SELECT pair_name, now.bar_time, now.close_price / earlier.close_price - 1 AS r,
         if(pair_name LIKE '%/USD', coalesce(size, 0) * r * latest, coalesce(size, 0) * r / (1 + r)) AS profit
  FROM closes AS now JOIN closes AS earlier USING (pair_name)
  JOIN (SELECT pair_name, arg_max(close_price, bar_time) AS latest FROM closes GROUP BY 1) USING (pair_name)
  LEFT JOIN held USING (pair_name)
  WHERE earlier.bar_time = now.bar_time - INTERVAL 1 HOUR QUALIFY count(*) OVER (PARTITION BY now.bar_time) = 5
), books AS (
  SELECT pair_name AS book, profit FROM profits UNION ALL SELECT 'Portfolio', sum(profit) FROM profits GROUP BY bar_time
), cutoffs AS (
  SELECT book, quantile_cont(profit, 0.05) AS cutoff_95, quantile_cont(profit, 0.01) AS cutoff_99 FROM books GROUP BY 1
)
SELECT book, count(*) AS scenarios, min(profit) AS worst_pnl_usd,
       greatest(0, -cutoff_95) AS var_95_usd, greatest(0, -avg(profit) FILTER (profit <= cutoff_95)) AS cvar_95_usd,
       greatest(0, -cutoff_99) AS var_99_usd, greatest(0, -avg(profit) FILTER (profit <= cutoff_99)) AS cvar_99_usd
FROM books JOIN cutoffs USING (book) GROUP BY book, cutoff_95, cutoff_99
