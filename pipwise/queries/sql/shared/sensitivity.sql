risk_factor, r AS correlation, @relationship,
slope * 1e-2 AS sensitivity_per_1pct_usd, intercept AS intercept_usd, r * r AS r_squared
