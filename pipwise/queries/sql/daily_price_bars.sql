WITH kept AS (
  SELECT * FROM @bars
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, pair_name, bar_time
    ORDER BY received_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC, volume DESC) = 1
)
SELECT feed_id, pair_name, bar_time::DATE AS bar_date, first(open_price ORDER BY bar_time) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, last(close_price ORDER BY bar_time) AS close_price,
       sum(volume) AS volume, count(*) AS bars
FROM kept GROUP BY 1, 2, 3
