count(*) AS total_trades,
count(*) FILTER (net > 0) AS winning_trades,
count(*) FILTER (net < 0) AS losing_trades
