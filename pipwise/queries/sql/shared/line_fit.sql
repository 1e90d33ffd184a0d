CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r,
CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS slope,
avg(y) - slope * avg(x) AS intercept
