SELECT file_id, dataset_name, file_name, missing_column
FROM (SELECT *, unnest(required) AS missing_column FROM @files)
WHERE NOT list_contains(header, missing_column)
