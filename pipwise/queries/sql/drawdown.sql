WITH books AS (SELECT *, pair_name AS book FROM @trades)
SELECT pair_name, trade_number, equity AS cumulative_net_pnl_usd, peak AS running_peak_usd,
       equity - peak AS drawdown_usd
FROM @equity_of_books
