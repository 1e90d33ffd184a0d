WITH counts AS (
  SELECT file_id, count(*) AS n, sum(len(cells) - list_count(cells))::BIGINT AS gaps, count(DISTINCT cells) AS different
  FROM @records GROUP BY file_id
)
SELECT file_id, dataset_name, file_name, coalesce(n, 0) AS row_count, len(header)::INTEGER AS column_count,
       coalesce(gaps, 0) AS missing_values, coalesce(n - different, 0) AS duplicate_rows,
       CASE WHEN is_complete THEN 'PASSED' ELSE 'FAILED' END AS validation_status
FROM @files AS files LEFT JOIN counts USING (file_id)
