SELECT market_id, model, count(*) AS n_rows,
       count(*) FILTER (actual_sales NOT BETWEEN lower_bound AND upper_bound) AS n_outside,
       n_outside / n_rows AS miss_rate, avg(upper_bound - lower_bound) AS mean_width,
       n_outside * 10 > n_rows AS degraded
FROM ($logged_forecasts)
WHERE actual_sales + lower_bound + upper_bound IS NOT NULL
GROUP BY market_id, model
