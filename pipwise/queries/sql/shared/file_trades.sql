(SELECT *, @usd_amounts FROM (SELECT * REPLACE (@clean_labels) FROM @trade_records)
 WHERE NOT is_garbled AND @is_valid_trade)
