WITH books AS (SELECT *, strategy_name AS book FROM @trades WHERE strategy_name IS NOT NULL)
SELECT strategy_name, count(*) AS total_trades, sum(net) AS equity_usd, max(peak) AS peak_usd,
       sum(net) - max(peak) AS drawdown_usd, max(peak - equity) AS max_drawdown_usd
FROM @equity_of_books GROUP BY strategy_name
