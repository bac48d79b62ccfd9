SELECT DISTINCT market_id, indicator, observation_date,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM indicator_history
