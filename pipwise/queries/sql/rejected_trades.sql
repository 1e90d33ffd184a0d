SELECT trade_id, pair_name, direction, is_open, logged_at,
       concat_ws(',',
         if(upper(regexp_replace(pair_name, @padding, '', 'g')) IN @pairs, NULL, 'pair_name'),
         if(upper(regexp_replace(direction, @padding, '', 'g')) IN ('LONG', 'SHORT'), NULL, 'direction'),
         if(isfinite(entry_price) AND entry_price > 0, NULL, 'entry_price'),
         if(isfinite(exit_price) AND exit_price > 0, NULL, 'exit_price'),
         if(isfinite(position_size) AND position_size > 0, NULL, 'position_size'),
         if(isfinite(commission), NULL, 'commission')) AS failed_columns
FROM trade_log WHERE failed_columns <> ''
