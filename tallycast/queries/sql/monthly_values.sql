SELECT market_id, indicator, date_trunc('month', observation_date)::DATE AS date,
       arg_max(value, observation_date) AS value, max(observation_date) AS source_date
FROM ($observations) WHERE value IS NOT NULL GROUP BY ALL
