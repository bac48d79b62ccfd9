SELECT market_id, month, count(*) AS n_models, avg(predicted_sales) AS ensemble_sales,
       max(actual) AS actual_sales, abs(ensemble_sales - max(actual)) AS ensemble_error,
       avg(abs(predicted_sales - actual)) AS member_error
FROM (SELECT *, avg(actual_sales) OVER (PARTITION BY market_id, month) AS actual
      FROM ($logged_forecasts) WHERE predicted_sales IS NOT NULL)
GROUP BY market_id, month
