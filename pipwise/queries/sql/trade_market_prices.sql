WITH closes AS (
  SELECT pair_name, bar_time, bar_time + INTERVAL 1 HOUR AS finished_at,
         last(close_price ORDER BY received_at, close_price) AS market_close
  FROM @bars GROUP BY pair_name, bar_time
)
SELECT trade_id, exits.pair_name, exit_time, exit_price, bar_time AS market_bar_time, market_close,
       (exit_price - market_close) / CASE exits.pair_name WHEN 'USD/JPY' THEN 1e-2 ELSE 1e-4 END AS deviation_pips
FROM @trades AS exits ASOF LEFT JOIN closes ON exits.pair_name = closes.pair_name AND exit_time >= finished_at
