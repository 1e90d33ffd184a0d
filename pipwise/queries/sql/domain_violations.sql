WITH labels AS (SELECT @clean_labels FROM trade_log)
SELECT 'pair_name' AS column_name, pair_name AS bad_value, count(*) AS row_count
FROM labels WHERE (pair_name IN @pairs) IS NOT TRUE GROUP BY 2
UNION ALL
SELECT 'direction', direction, count(*) FROM labels WHERE (direction IN ('LONG', 'SHORT')) IS NOT TRUE GROUP BY 2
