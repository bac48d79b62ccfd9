SELECT indicator, $reporting_lag AS assumed_lag, count(*) AS n_forecasts,
       avg((age_months <= $reporting_lag)::DOUBLE) AS share_in_time,
       list(age_months ORDER BY age_months)[ceil(0.95 * count(*))::BIGINT] AS observed_lag
FROM ($indicators_known_at_forecast_time)
WHERE list_contains($indicator_names, indicator)
GROUP BY indicator
