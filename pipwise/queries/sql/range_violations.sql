WITH checked AS (SELECT unnest(['entry_price', 'exit_price', 'position_size']) AS column_name),
cells AS (
  SELECT unnest(['entry_price', 'exit_price', 'position_size']) AS column_name,
         unnest([entry_price, exit_price, position_size]) AS x, true AS is_cell
  FROM trade_log
)
SELECT column_name, count(*) FILTER (x <= 0) AS violations, count(*) FILTER (x = 0) AS zero_values,
       count(*) FILTER (x < 0) AS negative_values, count(is_cell) FILTER (x IS NULL OR isnan(x)) AS missing_values,
       CASE WHEN violations = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM checked LEFT JOIN cells USING (column_name) GROUP BY column_name
