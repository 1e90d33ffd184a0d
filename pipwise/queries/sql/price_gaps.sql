WITH steps AS (
  SELECT feed_id, pair_name, lag(bar_time) OVER (PARTITION BY feed_id, pair_name ORDER BY bar_time) AS last_bar_time,
         bar_time AS next_bar_time
  FROM (SELECT DISTINCT feed_id, pair_name, bar_time FROM @bars)
)
SELECT *, date_diff('microsecond', last_bar_time, next_bar_time) / 36e8 AS gap_hours,
       list_contains(list_transform(generate_series(last_bar_time::DATE, next_bar_time::DATE, INTERVAL 1 DAY),
                                    lambda d: dayname(d)), 'Saturday') AS spans_weekend
FROM steps WHERE next_bar_time > last_bar_time + INTERVAL 1 HOUR
