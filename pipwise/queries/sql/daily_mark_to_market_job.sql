WITH marks AS (
  SELECT pair_name, bar_time::DATE AS mark_date, close_price AS mark_price
  FROM @valid_bars WHERE close_price > 0
  QUALIFY row_number() OVER (PARTITION BY pair_name, mark_date
                             ORDER BY bar_time DESC, received_at DESC, close_price DESC) = 1
), valued AS (
  SELECT *, coalesce(exit_time::DATE <= mark_date, false) AS is_realized,
         if(is_realized, exit_price, mark_price) AS price,
         (price - entry_price) * position_size * if(direction = 'SHORT', -1, 1)
           / if(pair_name IN ('USD/JPY', 'USD/INR'), price, 1) - commission AS net
  FROM @positions JOIN marks USING (pair_name)
  WHERE entry_time::DATE <= mark_date AND isfinite(entry_price) AND entry_price > 0 AND isfinite(commission)
    AND if(exit_time IS NULL, never_closed, isfinite(exit_price) AND exit_price > 0)
)
SELECT strategy_name, pair_name, mark_date, mark_price, count(*) FILTER (NOT is_realized) AS open_trades,
       fsum(if(is_realized, net, 0)) AS realized_usd, fsum(if(is_realized, 0, net)) AS unrealized_usd,
       realized_usd + unrealized_usd AS equity_usd
FROM valued GROUP BY 1, 2, 3, 4
