SELECT run_id, risk_factor, r AS correlation, r * r AS r_squared, scenarios
FROM @run_fits WHERE r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(abs(r), 9) DESC, risk_factor) = 1
