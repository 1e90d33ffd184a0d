(SELECT trade_id, pair_name, strategy_name, signal_type, direction, entry_price, exit_price,
        date_trunc('second', entry_time) AS entry_time, date_trunc('second', exit_time) AS exit_time, position_size,
        pnl, pnl_pips, holding_days, commission, is_open, logged_at, pnl AS original_pnl, pnl_pips AS original_pnl_pips,
        price_move AS signed_price_move, CASE pair_name WHEN 'USD/JPY' THEN 1e-2 ELSE 1e-4 END AS pip_size,
        price_move / pip_size AS corrected_pnl_pips, price_move * position_size AS gross_pnl_quote,
        divisor AS quote_to_usd_divisor, gross AS gross_pnl_usd, commission AS commission_usd, net AS net_pnl_usd,
        'USD' AS pnl_unit
 FROM @trades)
