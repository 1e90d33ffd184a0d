SELECT count(*) AS rows_processed, count(*) - count(DISTINCT [trade_id]) AS duplicate_trade_ids,
       coalesce(sum(pnl) FILTER (isfinite(pnl)), 0) AS original_pnl_total, coalesce(sum(gross), 0) AS gross_pnl_usd,
       coalesce(sum(commission), 0) AS commission_usd, coalesce(sum(net), 0) AS net_pnl_usd
FROM @trades
