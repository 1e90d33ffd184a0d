SELECT run_id, risk_factor, count(*) AS scenarios, min(x) AS min_shock, max(x) AS max_shock,
       count(DISTINCT x) < 2 AS is_constant
FROM @shocks GROUP BY run_id, risk_factor
