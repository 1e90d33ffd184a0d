(SELECT *, text IS NOT NULL AND CASE
          WHEN name LIKE '%ID' THEN as_id IS NULL
          WHEN name LIKE '%DateTime' THEN as_time IS NULL
          WHEN name = 'IsOpen' THEN as_flag IS NULL
          ELSE name NOT IN ('PairName', 'StrategyName', 'SignalType', 'Direction') AND as_number IS NULL
        END AS is_malformed
 FROM (SELECT *,
         CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(trim(text) AS BIGINT) END AS as_id,
         CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   AND isfinite(try_cast(trim(text) AS DOUBLE)) THEN try_cast(trim(text) AS DOUBLE) END AS as_number,
         CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)? *')
                   AND trim(text) NOT LIKE '0000%' THEN try_cast(trim(text)[:26] AS TIMESTAMP) END AS as_time,
         CASE lower(trim(text, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_flag
       FROM (SELECT file_id, dataset_name, header, required, is_complete, record_number, unnest(required) AS name,
                    unnest(list_transform(required, lambda wanted: cells[list_position(header, wanted)])) AS text
             FROM @records)))
