WITH days AS (
  SELECT strategy_name, exit_time::DATE AS day, sum(net) AS profit FROM @trades
  WHERE strategy_name IS NOT NULL AND exit_time IS NOT NULL GROUP BY 1, 2
), equity AS (
  SELECT *, sum(profit) OVER (PARTITION BY strategy_name ORDER BY day) AS equity FROM days
), falls AS (
  SELECT *, greatest(0, max(equity) OVER (PARTITION BY strategy_name ORDER BY day)) - equity AS fall FROM equity
)
SELECT strategy_name, count(*) AS trading_days, sum(profit) AS net_pnl_usd,
       CASE WHEN round(min(profit), 2) < round(max(profit), 2)
            THEN avg(profit) / stddev_samp(profit) END AS sharpe_ratio,
       avg(profit) / nullif(sqrt(avg(pow(least(0, profit), 2))), 0) AS sortino_ratio,
       max(fall) AS max_drawdown_usd, sum(profit) / nullif(max(fall), 0) AS recovery_factor
FROM falls GROUP BY 1
