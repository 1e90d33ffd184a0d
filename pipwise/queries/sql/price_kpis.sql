SELECT pair_name, @price_kpis FROM @bars GROUP BY pair_name
