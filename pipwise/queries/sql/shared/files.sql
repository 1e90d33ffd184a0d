(SELECT *, coalesce(list_transform(@line_cells, lambda name: regexp_replace(name, @padding, '', 'g')), []) AS header,
        coalesce(list_has_all(header, required), false) AS is_complete
 FROM (SELECT *,
              list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                          lambda text: text <> '') AS lines,
              lines[1] AS line,
              CASE dataset_name
                WHEN 'trades' THEN ['TradeID', 'PairName', 'StrategyName', 'SignalType', 'Direction', 'EntryPrice',
                                    'ExitPrice', 'EntryDateTime', 'ExitDateTime', 'PositionSize', 'PnL', 'PnL_Pips',
                                    'HoldingDays', 'Commission', 'IsOpen']
                WHEN 'prices' THEN ['DateTime', 'PairName', 'Open', 'High', 'Low', 'Close', 'Volume']
                WHEN 'scenarios' THEN ['ScenarioID', 'ParallelShift', 'VolShock', 'CorrShock', 'EURUSD_PnL',
                                       'USDJPY_PnL', 'GBPUSD_PnL', 'PortfolioPnL']
              END AS required
       FROM source_files))
