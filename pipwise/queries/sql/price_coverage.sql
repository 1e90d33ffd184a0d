SELECT feed_id, min(bar_time) AS first_time, max(bar_time) AS last_time, count(*) AS price_rows,
       count(DISTINCT pair_name) AS pair_count,
       coalesce(string_agg(DISTINCT pair_name, ', ' ORDER BY pair_name), '') AS pairs
FROM @valid_bars GROUP BY ROLLUP (feed_id)
