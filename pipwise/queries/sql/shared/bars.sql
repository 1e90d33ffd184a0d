(SELECT * FROM @valid_bars WHERE pair_name IS NOT NULL)
