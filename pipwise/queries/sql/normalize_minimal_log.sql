SELECT file_id, trade_id, pair_name, strategy_name, direction, entry_price, exit_price,
       date_trunc('second', entry_time) AS entry_time, date_trunc('second', exit_time) AS exit_time, position_size,
       pnl AS original_pnl, pnl_pips AS original_pnl_pips,
       price_move / if(pair_name = 'USD/JPY', 1e-2, 1e-4) AS corrected_pnl_pips,
       gross AS gross_pnl_usd, commission AS commission_usd, net AS net_pnl_usd
FROM (SELECT *, @usd_amounts FROM (SELECT * REPLACE (@clean_labels) FROM (
        SELECT @trade_fields FROM @all_cells
        WHERE dataset_name = 'trades'
          AND list_has_all(header || ['StrategyName', 'SignalType', 'HoldingDays', 'IsOpen'], required)
        GROUP BY file_id, record_number)))
WHERE NOT is_garbled AND @is_valid_trade
