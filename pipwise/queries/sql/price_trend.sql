SELECT pair_name,
       row_number() OVER (PARTITION BY pair_name ORDER BY bar_time, feed_id, received_at, close_price) AS position,
       bar_time, feed_id, close_price
FROM @bars
