WITH books AS (SELECT *, 'all' AS book FROM @trades)
SELECT trade_number, equity AS cumulative_net_pnl_usd, peak AS running_peak_usd, equity - peak AS drawdown_usd
FROM @equity_of_books
UNION ALL
SELECT 0, 0, 0, 0
