(SELECT * EXCLUDE (header, required, is_complete) FROM @all_cells WHERE is_complete)
