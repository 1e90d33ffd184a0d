(SELECT *, greatest(0, max(equity) OVER (PARTITION BY book ORDER BY trade_number)) AS peak
 FROM (SELECT *, sum(net) OVER (PARTITION BY book ORDER BY trade_number) AS equity
       FROM (SELECT *, row_number() OVER (PARTITION BY book ORDER BY @closing_order) AS trade_number FROM books)))
