WITH books AS (SELECT *, unnest([['pair', pair_name], ['strategy', strategy_name]]) AS book FROM @trades)
SELECT book[1] AS dimension, book[2] AS group_name, count(*) AS total_trades, sum(net) AS net_pnl_usd,
       max(peak) AS peak_usd, max(peak - equity) AS max_drawdown_usd
FROM @equity_of_books WHERE book[2] IS NOT NULL GROUP BY 1, 2
