WITH files AS (
  SELECT file_id, file_name, len(lines) - 1 AS records,
         CASE WHEN file_id > min(file_id) OVER (PARTITION BY file_name, csv_text) THEN 'RESENT'
              WHEN is_complete THEN 'LOADED' ELSE 'FAILED' END AS status
  FROM @files WHERE dataset_name = 'trades'
), loaded AS (
  SELECT file_id, 'LOADED' AS status, count(*) AS trades, sum(net) AS net FROM @file_trades GROUP BY file_id
)
SELECT file_id, file_name, status, coalesce(trades, 0) AS loaded_trades,
       CASE WHEN status = 'LOADED' THEN records - loaded_trades ELSE 0 END AS rejected_records,
       coalesce(net, 0) AS net_pnl_usd
FROM files LEFT JOIN loaded USING (file_id, status)
