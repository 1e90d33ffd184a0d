(pair_name IN @pairs AND direction IN ('LONG', 'SHORT')
 AND isfinite(entry_price) AND entry_price > 0 AND isfinite(exit_price) AND exit_price > 0
 AND isfinite(position_size) AND position_size > 0 AND isfinite(commission))
