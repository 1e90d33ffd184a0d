SELECT * EXCLUDE (is_garbled) FROM @trade_records
