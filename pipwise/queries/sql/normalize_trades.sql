SELECT * FROM @normalized_log
