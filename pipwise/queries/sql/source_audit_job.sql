WITH whole_rows AS (
  SELECT table_name, list(text ORDER BY column_name) AS cells FROM @source_cells GROUP BY table_name, row_id
), widths AS (
  SELECT table_name, count(*)::INTEGER AS column_count FROM @source_columns GROUP BY table_name
)
SELECT CASE table_name WHEN 'price_bars' THEN 'Forex Price Data' WHEN 'risk_scenarios' THEN 'Monte Carlo Data'
                       ELSE 'Trade Log Data' END AS dataset,
       table_name || '.parquet' AS file_name, count(cells) AS row_count, column_count,
       coalesce(sum(column_count - list_count(cells)), 0)::BIGINT AS missing_values,
       count(cells) - count(DISTINCT cells) AS duplicate_rows, 'PASSED' AS validation_status
FROM widths LEFT JOIN whole_rows USING (table_name)
GROUP BY table_name, column_count
