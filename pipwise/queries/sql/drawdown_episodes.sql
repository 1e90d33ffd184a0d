WITH steps AS (
  SELECT row_number() OVER (ORDER BY @closing_order) AS n, floor(net * 100 + 5e-1)::BIGINT AS cents FROM @trades
), curve AS (
  SELECT n, equity, greatest(0, max(equity) OVER (ORDER BY n)) AS peak
  FROM (SELECT n, (sum(cents) OVER (ORDER BY n))::BIGINT AS equity FROM steps)
), under_water AS (
  SELECT *, n - row_number() OVER (ORDER BY n) AS spell FROM curve WHERE equity < peak
)
SELECT min(n) - 1 AS peak_trade, first(n ORDER BY equity, n) AS trough_trade,
       CASE WHEN max(n) < (SELECT count(*) FROM steps) THEN max(n) + 1 END AS recovery_trade,
       count(*) AS trades_under_water, max(peak - equity) AS depth_cents
FROM under_water GROUP BY spell
