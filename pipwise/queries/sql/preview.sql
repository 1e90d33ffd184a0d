SELECT * FROM @scenarios ORDER BY ALL NULLS LAST LIMIT 5
