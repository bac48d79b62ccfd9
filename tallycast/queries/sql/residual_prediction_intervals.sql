WITH usable AS (FROM ($logged_forecasts) WHERE predicted_sales > 0),
factors AS (
    SELECT model, quantile_cont(actual_sales / predicted_sales, [0.025, 0.975]) AS tails
    FROM usable WHERE year(month) < 2019 GROUP BY model
)
SELECT market_id, model, month, predicted_sales, predicted_sales * tails[1] AS lower_bound,
       predicted_sales * tails[2] AS upper_bound
FROM usable LEFT JOIN factors USING (model)
WHERE year(month) >= 2019
