SELECT market_id, indicator, min(observation_date) AS first_date,
       max(observation_date) AS last_date, count(value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM ($observations)
GROUP BY market_id, indicator
