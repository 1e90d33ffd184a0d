SELECT pair_name, bar_time, feed_id, received_at, close_price,
       row_number() OVER (ORDER BY pair_name, bar_time, feed_id, received_at, close_price) AS position
FROM @bars
