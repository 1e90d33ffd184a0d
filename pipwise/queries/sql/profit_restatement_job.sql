WITH winners AS (
  SELECT * FROM trade_corrections QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY correction_id DESC) = 1
), stated AS (
  SELECT *, true AS logged, coalesce(trade_id IN (SELECT trade_id FROM winners), false) AS removed FROM trade_log
  UNION ALL BY NAME
  SELECT *, false AS logged, false AS removed FROM winners WHERE NOT is_cancelled
)
SELECT strategy_name, pair_name, date_trunc('month', exit_time)::DATE AS exit_month,
       count(*) FILTER (logged) AS logged_trades, sum(if(logged, net, 0)) AS logged_net_usd,
       count(*) FILTER (removed) AS removed_trades, sum(if(removed, net, 0)) AS removed_net_usd,
       count(*) FILTER (NOT logged) AS added_trades, sum(if(logged, 0, net)) AS added_net_usd,
       logged_trades - removed_trades + added_trades AS restated_trades,
       logged_net_usd - removed_net_usd + added_net_usd AS restated_net_usd
FROM (SELECT *, @usd_amounts FROM (SELECT * REPLACE (@clean_labels) FROM stated) WHERE @is_valid_trade)
GROUP BY 1, 2, 3
