WITH ids AS (SELECT min(scenario_id) AS low, max(scenario_id) AS high, (low + (high::HUGEINT - low) // 2)::BIGINT AS mid
             FROM @scenarios),
ranges AS (
  SELECT unnest(['all', 'lower', 'upper']) AS range_name, unnest([low, low, mid + 1]) AS from_id,
         unnest([high, mid, high]) AS to_id
  FROM ids WHERE low IS NOT NULL
)
SELECT range_name, from_id, to_id, count(scenario_id) AS scenarios, avg(portfolio_pnl) AS average_pnl_usd,
       max(portfolio_pnl) AS max_pnl_usd, min(portfolio_pnl) AS min_pnl_usd
FROM ranges LEFT JOIN @scenarios AS used ON scenario_id BETWEEN from_id AND to_id GROUP BY 1, 2, 3
