SELECT market_id, indicator, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       n_missing / n_rows AS missing_rate,
       coalesce(list(observation_date ORDER BY observation_date) FILTER (value IS NULL), [])
           AS missing_dates,
       date_diff(unit, min(observation_date), max(observation_date)) + 1
           - count(DISTINCT date_trunc(unit, observation_date)) AS absent_periods
FROM (SELECT *, if(indicator = 'gdp', 'quarter', 'month') AS unit FROM ($observations))
GROUP BY market_id, indicator, unit
