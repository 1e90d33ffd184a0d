SELECT strategy_name, side,
       (row_number() OVER (PARTITION BY strategy_name, side
                           ORDER BY if(side = 'best', -net, net), trade_id NULLS LAST, exit_time NULLS LAST, pair_name)
       )::INTEGER AS position,
       trade_id, pair_name, exit_time, net AS net_pnl_usd
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM @trades WHERE strategy_name IS NOT NULL)
QUALIFY position <= 5
