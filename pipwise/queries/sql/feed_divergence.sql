WITH compared AS (
  SELECT feed_id, pair_name, count(*) OVER same_bar AS quotes,
         1e4 * abs(close_price / median(close_price) OVER same_bar - 1) AS gap
  FROM @bars WHERE close_price > 0
  WINDOW same_bar AS (PARTITION BY pair_name, bar_time)
)
SELECT feed_id, pair_name, count(*) AS compared_bars, avg(gap) AS average_gap_bps, max(gap) AS largest_gap_bps,
       count(*) FILTER (gap > 50) AS outliers
FROM compared WHERE quotes >= 3 GROUP BY 1, 2
