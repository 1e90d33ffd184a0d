SELECT feed_id, count(*) AS bars, count(*) FILTER (inverted) AS inverted_ranges,
       count(*) FILTER (odd_open) AS stray_opens, count(*) FILTER (odd_close) AS stray_closes,
       count(*) FILTER (worthless) AS non_positive_prices, count(*) FILTER (volume < 0) AS negative_volumes,
       count(*) FILTER (inverted OR odd_open OR odd_close OR worthless OR volume < 0) AS faulty_bars,
       CASE WHEN faulty_bars = 0 THEN 'PASSED' ELSE 'WARNING' END AS status
FROM (SELECT *, low_price > high_price AS inverted, open_price < low_price OR open_price > high_price AS odd_open,
             close_price < low_price OR close_price > high_price AS odd_close,
             open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS worthless
      FROM @valid_bars)
GROUP BY feed_id
