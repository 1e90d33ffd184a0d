WITH prices AS (
  SELECT pair_name, bar_time::DATE AS market_date, count(*) AS bar_count, max(high_price) AS highest_price,
         min(low_price) AS lowest_price, avg(close_price) AS average_price
  FROM @bars GROUP BY 1, 2
), profits AS (
  SELECT pair_name, exit_time::DATE AS market_date, count(*) AS trade_count, sum(net) AS net FROM @trades GROUP BY 1, 2
)
SELECT pair_name, market_date, coalesce(bar_count, 0) AS bars, highest_price, lowest_price, average_price,
       coalesce(trade_count, 0) AS trades, coalesce(net, 0) AS net_pnl_usd
FROM prices FULL JOIN profits USING (pair_name, market_date)
WHERE pair_name IN ('EUR/USD', 'USD/JPY') AND market_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-28'
