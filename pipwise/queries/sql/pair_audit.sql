SELECT (row_number() OVER (ORDER BY round(sum(net), 2) DESC, pair_name))::INTEGER AS position, pair_name,
       count(trade_id) AS trades, @usd_totals
FROM @trades GROUP BY pair_name
