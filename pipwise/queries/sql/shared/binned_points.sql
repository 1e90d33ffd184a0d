(WITH span AS (
   SELECT min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
          max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS high, min(bins) AS n
   FROM points
 ), edges AS (
   SELECT (i + 1)::INTEGER AS bin_number, i + 1 = n AS is_last,
          low + i * ((high - low) / n) AS left_edge, low + (i + 1) * ((high - low) / n) AS right_edge
   FROM (SELECT *, unnest(range(n)) AS i FROM span)
 )
 SELECT * FROM edges LEFT JOIN points ON x >= left_edge AND (x < right_edge OR is_last))
