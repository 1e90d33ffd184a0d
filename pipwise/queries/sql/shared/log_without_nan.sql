(SELECT * REPLACE (
    if(isnan(entry_price), NULL, entry_price) AS entry_price,
    if(isnan(exit_price), NULL, exit_price) AS exit_price,
    if(isnan(position_size), NULL, position_size) AS position_size,
    if(isnan(pnl), NULL, pnl) AS pnl,
    if(isnan(pnl_pips), NULL, pnl_pips) AS pnl_pips,
    if(isnan(holding_days), NULL, holding_days) AS holding_days,
    if(isnan(commission), NULL, commission) AS commission)
 FROM trade_log)
