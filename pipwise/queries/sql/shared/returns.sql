(SELECT *, close_price / lag(close_price) OVER (PARTITION BY feed_id, pair_name ORDER BY bar_time) - 1 AS bar_return
 FROM (SELECT feed_id, pair_name, bar_time, last(close_price ORDER BY received_at, close_price) AS close_price
       FROM @bars WHERE close_price > 0 GROUP BY 1, 2, 3))
