SELECT market_id, indicator, max(observation_date) AS last_date,
       date_diff('month', last_date, DATE '2020-01-01')::INTEGER AS months_behind,
       $reporting_lag AS allowed_lag,
       coalesce(months_behind > allowed_lag, true) AS stale
FROM ($expected_series)
LEFT JOIN (FROM ($observations) WHERE value IS NOT NULL AND observation_date < DATE '2020-01-01')
USING (market_id, indicator)
GROUP BY market_id, indicator
