SELECT risk_factor, r AS correlation, r * r AS r_squared FROM @pooled_fits
