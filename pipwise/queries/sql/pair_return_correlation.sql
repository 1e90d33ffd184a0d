WITH closes AS (
  SELECT feed_id, pair_name, bar_time, last(close_price ORDER BY received_at, close_price) AS close_price
  FROM @bars WHERE close_price > 0 GROUP BY ALL
), moves AS (
  SELECT feed_id, pair_name, now.bar_time, now.close_price / earlier.close_price - 1 AS r
  FROM closes AS now JOIN closes AS earlier USING (feed_id, pair_name)
  WHERE earlier.bar_time = now.bar_time - INTERVAL 1 HOUR
)
SELECT feed_id, a.pair_name AS pair_a, b.pair_name AS pair_b, count(*) AS common_hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves AS a JOIN moves AS b USING (feed_id, bar_time) WHERE a.pair_name < b.pair_name GROUP BY 1, 2, 3
