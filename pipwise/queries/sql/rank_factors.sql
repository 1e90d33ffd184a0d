SELECT (row_number() OVER (PARTITION BY run_id ORDER BY round(abs(r), 12) DESC NULLS LAST, risk_factor))::INTEGER
         AS position,
       run_id, @sensitivity
FROM @run_fits
