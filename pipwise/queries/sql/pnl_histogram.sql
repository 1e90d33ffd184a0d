WITH points AS (SELECT net AS x, 20 AS bins FROM @trades)
SELECT bin_number, left_edge, right_edge, count(x) AS trades, (SELECT avg(x) FROM points) AS mean_net_pnl_usd
FROM @binned_points GROUP BY 1, 2, 3
