SELECT pair_name, count(*) AS trades, count(*) FILTER (abs(pnl - implied) > 1e-2) AS mismatches,
       sum(pnl) AS booked_total, sum(implied) AS quote_total,
       sum(abs(pnl)) / nullif(sum(abs(implied)), 0) AS scale_ratio
FROM (SELECT *, price_move * position_size AS implied FROM @trades WHERE isfinite(pnl))
GROUP BY pair_name
