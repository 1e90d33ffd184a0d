(SELECT * FROM (SELECT * REPLACE (@clean_labels), @never_closed AS never_closed FROM trade_log AS logged)
 WHERE pair_name IN @pairs AND direction IN ('LONG', 'SHORT') AND isfinite(position_size) AND position_size > 0)
