WITH lags AS (
    SELECT indicator, unnest(months)::INTEGER AS lag_months
    FROM (VALUES ('retail_sales', range(1, 13)), ('consumer_credit', range(1, 7)),
                 ('personal_consumption', range(2, 7)), ('unemployment_rate', range(1, 7)),
                 ('gdp', [3, 6, 9, 12])) AS periods(indicator, months)
)
SELECT *, first(mean_abs_r) OVER (PARTITION BY indicator ORDER BY lag_months) - mean_abs_r AS decay
FROM (SELECT indicator, lag_months, count(r) AS n_markets, avg(r) AS mean_r,
             avg(abs(r)) AS mean_abs_r
      FROM lags LEFT JOIN ($rank_lag_correlations) ON feature = indicator || '_lag_' || lag_months
      GROUP BY indicator, lag_months)
