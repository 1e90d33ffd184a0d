WITH days AS (
  SELECT strategy_name, sum(net) AS profit,
         quantile_cont(sum(net), 0.05) OVER (PARTITION BY strategy_name) AS cutoff_95,
         quantile_cont(sum(net), 0.01) OVER (PARTITION BY strategy_name) AS cutoff_99
  FROM @trades WHERE strategy_name IS NOT NULL AND exit_time IS NOT NULL GROUP BY strategy_name, exit_time::DATE
)
SELECT strategy_name, count(*) AS trading_days, avg(profit) AS mean_day_usd, stddev_samp(profit) AS volatility_usd,
       min(profit) AS worst_day_usd,
       greatest(0, -min(cutoff_95)) AS var_95_usd,
       greatest(0, -avg(profit) FILTER (profit <= cutoff_95 + 1e-9)) AS cvar_95_usd,
       greatest(0, -min(cutoff_99)) AS var_99_usd,
       greatest(0, -avg(profit) FILTER (profit <= cutoff_99 + 1e-9)) AS cvar_99_usd
FROM days GROUP BY strategy_name
