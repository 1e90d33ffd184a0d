SELECT table_name, coalesce(column_name, '(all)') AS column_name, count(row_id) AS cells,
       count(row_id) - count(text) AS missing_cells, 100e0 * missing_cells / nullif(cells, 0) AS missing_pct
FROM @source_columns AS listed LEFT JOIN @source_cells AS found USING (table_name, column_name)
GROUP BY table_name, ROLLUP (column_name)
