SELECT chart, category,
       (row_number() OVER (PARTITION BY chart ORDER BY round(sum(net), 2), category))::INTEGER AS position,
       sum(net) AS net_pnl_usd, sum(net) >= 0 AS is_gain
FROM (SELECT unnest(['pair', 'strategy']) AS chart, unnest([pair_name, strategy_name]) AS category, net FROM @trades)
WHERE category IS NOT NULL GROUP BY chart, category
