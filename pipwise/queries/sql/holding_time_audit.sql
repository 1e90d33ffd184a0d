SELECT pair_name, count(*) AS trades, count(*) FILTER (days IS NULL) AS untimed_trades,
       count(*) FILTER (days < 0) AS exits_before_entry,
       count(*) FILTER (days >= 0 AND abs(holding_days - days) > 1e-2) AS mismatches,
       avg(days) FILTER (days >= 0) AS average_days, max(days) FILTER (days >= 0) AS longest_days
FROM (SELECT *, date_diff('microsecond', entry_time, exit_time) / 1e6 / 3600 / 24 AS days FROM @trades)
GROUP BY pair_name
