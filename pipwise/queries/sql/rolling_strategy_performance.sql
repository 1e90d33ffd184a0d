WITH exits AS (
  SELECT strategy_name, exit_time::DATE AS exit_date, net FROM @trades
  WHERE strategy_name IS NOT NULL AND exit_time IS NOT NULL
)
SELECT days.strategy_name, days.exit_date, count(*) AS total_trades, 100 * avg((net > 0)::INTEGER) AS win_rate_pct,
       sum(net) AS net_pnl_usd, @profit_factor AS profit_factor
FROM (SELECT DISTINCT strategy_name, exit_date FROM exits) AS days
JOIN exits ON exits.strategy_name = days.strategy_name AND days.exit_date - exits.exit_date BETWEEN 0 AND 29
GROUP BY 1, 2
