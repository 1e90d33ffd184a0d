SELECT signal_type, @outcomes, count(*) FILTER (net = 0) AS breakeven_trades,
       100 * avg((net > 0)::INTEGER) AS win_rate_pct
FROM @trades GROUP BY signal_type
