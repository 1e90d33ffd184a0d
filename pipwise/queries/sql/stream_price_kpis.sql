SELECT feed_id, pair_name, @price_kpis FROM @bars GROUP BY feed_id, pair_name
