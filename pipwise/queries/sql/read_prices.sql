SELECT file_id,
       max(as_time) FILTER (name = 'DateTime') AS bar_time,
       max(text) FILTER (name = 'PairName') AS pair_name,
       max(as_number) FILTER (name = 'Open') AS open_price,
       max(as_number) FILTER (name = 'High') AS high_price,
       max(as_number) FILTER (name = 'Low') AS low_price,
       max(as_number) FILTER (name = 'Close') AS close_price,
       max(as_number) FILTER (name = 'Volume') AS volume
FROM @cells
WHERE dataset_name = 'prices'
GROUP BY file_id, record_number
HAVING bool_and(name = 'PairName' OR (text IS NOT NULL AND NOT is_malformed))
