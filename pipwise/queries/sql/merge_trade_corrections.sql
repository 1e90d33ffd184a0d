SELECT *, NULL::BIGINT AS correction_id FROM trade_log ANTI JOIN trade_corrections USING (trade_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_cancelled)
FROM (SELECT * FROM trade_corrections QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY correction_id DESC) = 1)
WHERE NOT is_cancelled
