WITH books AS (SELECT *, 'all' AS book FROM @trades)
SELECT @performance_summary FROM @equity_of_books
