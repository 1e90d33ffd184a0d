WITH checked AS (
  SELECT 'trades' AS dataset_name,
         unnest(['EntryPrice', 'ExitPrice', 'PositionSize', 'PnL', 'PnL_Pips', 'Commission', 'EntryDateTime',
                 'ExitDateTime']) AS name
  UNION ALL
  SELECT 'prices', unnest(['DateTime', 'Open', 'High', 'Low', 'Close', 'Volume'])
  UNION ALL
  SELECT 'scenarios',
         unnest(['ParallelShift', 'VolShock', 'CorrShock', 'EURUSD_PnL', 'USDJPY_PnL', 'GBPUSD_PnL', 'PortfolioPnL'])
)
SELECT dataset_name, name AS column_name, count(file_id) AS cells,
       count(file_id) FILTER (text IS NULL) AS missing_cells, count(*) FILTER (is_malformed) AS malformed_cells,
       CASE WHEN missing_cells + malformed_cells = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM checked LEFT JOIN @cells AS found USING (dataset_name, name)
GROUP BY dataset_name, name
