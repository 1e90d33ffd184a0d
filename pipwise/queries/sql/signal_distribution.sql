SELECT signal_type, count(*) AS trades, 100e0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM @trades GROUP BY signal_type
