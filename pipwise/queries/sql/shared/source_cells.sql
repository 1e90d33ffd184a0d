(SELECT 'trade_log' AS table_name, column_name, row_id,
        CASE WHEN NOT (text IN ('nan', '-nan')
                       AND column_name NOT IN ('pair_name', 'strategy_name', 'signal_type', 'direction'))
             THEN text END AS text
 FROM (SELECT COLUMNS(*)::VARCHAR, row_number() OVER () AS row_id FROM trade_log)
 UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
 UNION ALL
 SELECT 'price_bars' AS table_name, column_name, row_id,
        CASE WHEN NOT (text IN ('nan', '-nan') AND column_name NOT IN ('pair_name'))
             THEN text END AS text
 FROM (SELECT COLUMNS(*)::VARCHAR, row_number() OVER () AS row_id FROM price_bars)
 UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
 UNION ALL
 SELECT 'risk_scenarios' AS table_name, column_name, row_id,
        CASE WHEN NOT (text IN ('nan', '-nan'))
             THEN text END AS text
 FROM (SELECT COLUMNS(*)::VARCHAR, row_number() OVER () AS row_id FROM risk_scenarios)
 UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
