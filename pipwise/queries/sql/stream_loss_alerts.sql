WITH running AS (
  SELECT strategy_name, exit_time::DATE AS exit_date, logged_at AS alerted_at, count(*) OVER so_far AS trades_at_alert,
         (sum(floor(net * 100 + 5e-1)::HUGEINT) OVER so_far)::BIGINT AS net_at_alert_cents
  FROM @trades WHERE strategy_name IS NOT NULL AND exit_time IS NOT NULL
  WINDOW so_far AS (PARTITION BY strategy_name, exit_time::DATE ORDER BY logged_at)
)
SELECT * FROM running WHERE net_at_alert_cents < -100000
QUALIFY row_number() OVER (PARTITION BY strategy_name, exit_date ORDER BY alerted_at) = 1
