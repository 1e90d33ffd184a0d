WITH books AS (SELECT *, strategy_name AS book FROM @trades WHERE strategy_name IS NOT NULL)
SELECT strategy_name, trade_number, equity AS cumulative_net_pnl_usd, peak AS running_peak_usd,
       equity - peak AS drawdown_usd
FROM @equity_of_books
UNION ALL
SELECT DISTINCT strategy_name, 0, 0, 0, 0 FROM books
