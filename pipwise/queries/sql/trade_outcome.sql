SELECT trade_id, pair_name, net AS net_pnl_usd,
       CASE WHEN net > 0 THEN 'WIN' WHEN net < 0 THEN 'LOSS' ELSE 'BREAKEVEN' END AS outcome
FROM @trades
