file_id,
max(as_id) FILTER (name = 'TradeID') AS trade_id,
max(text) FILTER (name = 'PairName') AS pair_name,
max(text) FILTER (name = 'StrategyName') AS strategy_name,
max(text) FILTER (name = 'SignalType') AS signal_type,
max(text) FILTER (name = 'Direction') AS direction,
max(as_number) FILTER (name = 'EntryPrice') AS entry_price,
max(as_number) FILTER (name = 'ExitPrice') AS exit_price,
max(as_time) FILTER (name = 'EntryDateTime') AS entry_time,
max(as_time) FILTER (name = 'ExitDateTime') AS exit_time,
max(as_number) FILTER (name = 'PositionSize') AS position_size,
max(as_number) FILTER (name = 'PnL') AS pnl,
max(as_number) FILTER (name = 'PnL_Pips') AS pnl_pips,
max(as_number) FILTER (name = 'HoldingDays') AS holding_days,
max(as_number) FILTER (name = 'Commission') AS commission,
max(as_flag) FILTER (name = 'IsOpen') AS is_open,
(count(*) FILTER (is_malformed))::INTEGER AS malformed_cells,
bool_or(is_malformed AND name NOT IN ('TradeID', 'HoldingDays', 'IsOpen')) AS is_garbled
