WITH prices AS (
  SELECT pair_name, last(close_price ORDER BY bar_time, received_at, close_price) AS current_price
  FROM @bars WHERE close_price > 0 GROUP BY pair_name
), still_open AS (
  SELECT * REPLACE (@clean_labels) FROM trade_log AS opened
  WHERE is_open AND NOT EXISTS (FROM trade_log AS closed WHERE closed.trade_id = opened.trade_id AND NOT closed.is_open)
)
SELECT trade_id, pair_name, strategy_name, direction, position_size, entry_price, current_price,
       (current_price - entry_price) * position_size * if(direction = 'SHORT', -1, 1)
         / if(pair_name IN ('USD/JPY', 'USD/INR'), current_price, 1) - commission AS unrealized_pnl_usd
FROM still_open LEFT JOIN prices USING (pair_name)
WHERE pair_name IN @pairs AND direction IN ('LONG', 'SHORT') AND isfinite(entry_price) AND entry_price > 0
  AND isfinite(position_size) AND position_size > 0 AND isfinite(commission)
