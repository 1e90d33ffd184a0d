WITH trades AS (
  SELECT file_id, record_number, net
  FROM (SELECT *, @usd_amounts FROM (SELECT * REPLACE (@clean_labels) FROM (
          SELECT record_number, @trade_fields FROM @cells WHERE dataset_name = 'trades'
          GROUP BY file_id, record_number)))
  WHERE NOT is_garbled AND @is_valid_trade
), extras AS (
  SELECT file_id, record_number, column_name, cells[list_position(header, column_name)] AS column_value
  FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM @records WHERE dataset_name = 'trades')
  WHERE NOT list_contains(required, column_name)
    AND column_name NOT IN ('', 'OriginalPnL', 'OriginalPnL_Pips', 'SignedPriceMove', 'PipSize', 'CorrectedPnL_Pips',
                            'GrossPnL_QuoteCurrency', 'QuoteToUSD_Divisor', 'GrossPnL_USD', 'Commission_USD',
                            'NetPnL_USD', 'PnL_Unit')
)
SELECT column_name, column_value, count(*) AS trades, fsum(net) AS net_pnl_usd
FROM trades JOIN extras USING (file_id, record_number)
WHERE column_value IS NOT NULL GROUP BY ALL
