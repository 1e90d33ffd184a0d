(SELECT @trade_fields FROM @cells WHERE dataset_name = 'trades' GROUP BY file_id, record_number)
