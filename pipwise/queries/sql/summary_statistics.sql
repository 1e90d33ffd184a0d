SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM @source_columns AS listed
LEFT JOIN (SELECT *, try_cast(text AS DOUBLE) AS x FROM @source_cells WHERE isfinite(x)) USING (table_name, column_name)
WHERE column_type = 'DOUBLE'
GROUP BY table_name, column_name
