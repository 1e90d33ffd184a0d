(SELECT 'trade_log' AS table_name, column_name, column_type FROM (DESCRIBE trade_log)
 UNION ALL
 SELECT 'price_bars' AS table_name, column_name, column_type FROM (DESCRIBE price_bars)
 UNION ALL
 SELECT 'risk_scenarios' AS table_name, column_name, column_type FROM (DESCRIBE risk_scenarios))
