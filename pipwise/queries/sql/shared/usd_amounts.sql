(exit_price - entry_price) * CASE direction WHEN 'SHORT' THEN -1 ELSE 1 END AS price_move,
CASE WHEN pair_name IN ('USD/JPY', 'USD/INR') THEN exit_price ELSE 1 END AS divisor,
price_move * position_size / divisor AS gross,
gross - commission AS net
