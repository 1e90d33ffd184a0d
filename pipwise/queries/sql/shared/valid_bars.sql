(SELECT * FROM price_bars
 WHERE bar_time IS NOT NULL AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
   AND isfinite(close_price) AND isfinite(volume))
