SELECT model, month, count(*) AS n_markets, avg(e) AS mean_error, sqrt(avg(e ^ 2)) AS rmse,
       100 * avg(abs(e / nullif(y_true, 0))) AS mape,
       count(lower_bound + upper_bound) AS n_intervals,
       count(lower_bound + upper_bound) FILTER (y_true NOT BETWEEN lower_bound AND upper_bound)
           AS n_outside
FROM ($scored_forecasts)
GROUP BY model, month
