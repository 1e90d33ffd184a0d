SELECT column_name, as_logged, count(*) AS row_count, upper(regexp_replace(as_logged, @padding, '', 'g')) AS cleaned
FROM (SELECT unnest(['pair_name', 'direction']) AS column_name, unnest([pair_name, direction]) AS as_logged
      FROM trade_log)
GROUP BY column_name, as_logged
