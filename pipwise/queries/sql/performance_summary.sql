WITH books AS (SELECT *, pair_name AS book FROM @trades)
SELECT pair_name, @performance_summary FROM @equity_of_books GROUP BY pair_name
