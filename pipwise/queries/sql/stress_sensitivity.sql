SELECT (row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, risk_factor))::INTEGER AS position, @sensitivity
FROM @pooled_fits
