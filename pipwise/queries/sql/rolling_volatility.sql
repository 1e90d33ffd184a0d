SELECT *, CASE WHEN count(bar_return) OVER recent = 24 THEN stddev_samp(bar_return) OVER recent END AS volatility_24
FROM @returns
WINDOW recent AS (PARTITION BY feed_id, pair_name ORDER BY bar_time ROWS 23 PRECEDING)
