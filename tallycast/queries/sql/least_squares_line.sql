CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope,
avg(y) - slope * avg(x) AS intercept
