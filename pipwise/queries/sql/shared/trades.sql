(SELECT *, @usd_amounts FROM (SELECT * REPLACE (@clean_labels) FROM @log_without_nan) WHERE @is_valid_trade)
