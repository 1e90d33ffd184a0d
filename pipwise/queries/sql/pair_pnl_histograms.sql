WITH spans AS (
  SELECT pair_name, avg(net) AS mean_net, CASE WHEN min(net) = max(net) THEN 0.5 ELSE 0 END AS margin,
         min(net) - margin AS low, max(net) + margin AS high
  FROM @trades GROUP BY pair_name
), edges AS (
  SELECT *, low + i * ((high - low) / 20) AS left_edge, low + (i + 1) * ((high - low) / 20) AS right_edge
  FROM (SELECT *, unnest(range(20)) AS i FROM spans)
)
SELECT edges.pair_name, (i + 1)::INTEGER AS bin_number, left_edge, right_edge, count(net) AS trades,
       mean_net AS mean_net_pnl_usd
FROM edges LEFT JOIN @trades AS priced
  ON priced.pair_name = edges.pair_name AND net >= left_edge AND (net < right_edge OR i = 19)
GROUP BY ALL
