WITH held AS (
  SELECT *, position_size * if(pair_name LIKE '%/USD', entry_price, 1) AS notional,
         unnest(generate_series(date_trunc('hour', entry_time),
                                coalesce(exit_time, (SELECT max(logged_at) FROM trade_log)),
                                INTERVAL 1 HOUR)) AS snapshot_time
  FROM @positions
  WHERE isfinite(entry_price) AND entry_price > 0 AND (exit_time IS NOT NULL OR never_closed)
)
SELECT pair_name, snapshot_time, count(*) AS held_trades,
       fsum(if(direction = 'LONG', notional, 0)) AS long_exposure_usd,
       fsum(if(direction = 'SHORT', notional, 0)) AS short_exposure_usd,
       long_exposure_usd - short_exposure_usd AS net_exposure_usd
FROM held WHERE snapshot_time >= entry_time AND (exit_time IS NULL OR snapshot_time < exit_time) GROUP BY 1, 2
