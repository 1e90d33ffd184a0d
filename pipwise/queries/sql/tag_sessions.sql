SELECT trade_id, pair_name, exit_time, net AS net_pnl_usd, hour_of_day, session_name, is_overlap FROM @tagged_trades
