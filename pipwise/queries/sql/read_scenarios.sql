SELECT file_id,
       max(as_id) FILTER (name = 'ScenarioID') AS scenario_id,
       max(as_number) FILTER (name = 'ParallelShift') AS parallel_shift,
       max(as_number) FILTER (name = 'VolShock') AS vol_shock,
       max(as_number) FILTER (name = 'CorrShock') AS corr_shock,
       max(as_number) FILTER (name = 'EURUSD_PnL') AS eurusd_pnl,
       max(as_number) FILTER (name = 'USDJPY_PnL') AS usdjpy_pnl,
       max(as_number) FILTER (name = 'GBPUSD_PnL') AS gbpusd_pnl,
       max(as_number) FILTER (name = 'PortfolioPnL') AS portfolio_pnl
FROM @cells
WHERE dataset_name = 'scenarios'
GROUP BY file_id, record_number
HAVING bool_and(name = 'ScenarioID' OR (text IS NOT NULL AND NOT is_malformed))
