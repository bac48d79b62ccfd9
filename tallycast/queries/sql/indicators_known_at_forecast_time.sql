SELECT market_id, indicator, forecast_time::DATE AS forecast_date, observation_date, value,
       published_at, date_diff('month', observation_date, forecast_time)::INTEGER AS age_months
FROM ($valued_releases)
JOIN generate_series(TIMESTAMP '2019-02-15', TIMESTAMP '2020-03-15', INTERVAL 1 MONTH)
    AS times(forecast_time) ON published_at <= forecast_time
QUALIFY row_number() OVER (PARTITION BY market_id, indicator, forecast_time
                           ORDER BY observation_date DESC, published_at DESC, release_id DESC) = 1
